"""CLI for the text operators. Each command reads a Parquet table and writes a new one."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from wardcast.llm import decontamination, repeated_passages, toxicity
from wardcast.llm.bpe import ByteBpe
from wardcast.llm.chat import TokenBudget, format_windows
from wardcast.llm.exact_duplicates import drop_copies
from wardcast.llm.html_text import extract_text
from wardcast.llm.near_duplicates import SimilarityConfig, drop_near_copies
from wardcast.llm.sharding import KdTree
from wardcast.llm.token_counts import UnigramVocabulary, count_tokens
from wardcast.runtime import build_session


def _extract_text(pages: DataFrame, options: Namespace) -> None:
    """Extract the visible text from web pages."""
    extract_text(pages).write.parquet(options.output)


def _drop_toxic(documents: DataFrame, options: Namespace) -> None:
    """Train a tagger on the labelled documents and drop toxic documents."""
    labels = documents.sparkSession.read.parquet(options.labels)
    tagger = toxicity.ToxicityTagger.fit(documents, labels)
    tagger.drop_toxic(documents, options.threshold).write.parquet(options.output)


def _drop_exact_duplicates(documents: DataFrame, options: Namespace) -> None:
    """Deduplicate documents with identical text."""
    drop_copies(documents).write.parquet(options.output)


def _drop_near_duplicates(documents: DataFrame, options: Namespace) -> None:
    """Keep one document per cluster of near-duplicates."""
    similarity = SimilarityConfig(options.words, options.threshold)
    drop_near_copies(documents, similarity).write.parquet(options.output)


def _drop_contaminated(documents: DataFrame, options: Namespace) -> None:
    """Drop documents that share an n-gram with a benchmark."""
    benchmark = documents.sparkSession.read.parquet(options.benchmark)
    decontaminated = decontamination.drop_contaminated(
        documents, benchmark, options.words, options.slop
    )
    decontaminated.write.parquet(options.output)


def _remove_repeated_passages(documents: DataFrame, options: Namespace) -> None:
    """Remove passages that appear earlier in the corpus."""
    passages = repeated_passages.RepeatedPassages.find(documents, options.words)
    passages.remove_repeats().write.parquet(options.output)


def _count_tokens(documents: DataFrame, options: Namespace) -> None:
    """Count each document's tokens using a SentencePiece model."""
    vocabulary = UnigramVocabulary.from_sentencepiece(options.model)
    count_tokens(documents, vocabulary).write.parquet(options.output)


def _encode(documents: DataFrame, options: Namespace) -> None:
    """Encode text as byte-level BPE token ids."""
    bpe = ByteBpe.load(documents.sparkSession, options.tokenizer)
    bpe.encode(documents).write.parquet(options.output)


def _decode(encoded: DataFrame, options: Namespace) -> None:
    """Decode byte-level BPE token ids to text."""
    bpe = ByteBpe.load(encoded.sparkSession, options.tokenizer)
    bpe.decode(encoded).write.parquet(options.output)


def _format_chats(turns: DataFrame, options: Namespace) -> None:
    """Format conversations as masked training windows."""
    budget = TokenBudget(options.tokens, options.history_turns, options.history_tokens)
    format_windows(turns, options.tokenizer, budget).write.parquet(options.output)


def _shard(documents: DataFrame, options: Namespace) -> None:
    """Write equal-sized shards of documents, clustered by the comma-separated columns."""
    tree = KdTree.fit(documents, options.columns.split(","), options.target_bytes)
    tree.write(documents, options.output)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="wardcast.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: Callable, *required_args: str, **defaults: float
    ) -> None:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in ("table", "output", *required_args):
            subparser.add_argument(argument)
        for option, value in defaults.items():
            flag = f"--{option.replace('_', '-')}"
            subparser.add_argument(
                flag, type=type(value), default=value, help=f"default: {value}"
            )

    add_command("extract-text", _extract_text)
    add_command(
        "drop-toxic", _drop_toxic, "labels", threshold=toxicity.TOXICITY_THRESHOLD
    )
    add_command("drop-copies", _drop_exact_duplicates)
    similarity_defaults = {
        "words": SimilarityConfig.width,
        "threshold": SimilarityConfig.threshold,
    }
    add_command("drop-near-copies", _drop_near_duplicates, **similarity_defaults)
    decontamination_defaults = {"words": decontamination.WINDOW_WORDS, "slop": 0}
    add_command(
        "drop-contaminated", _drop_contaminated, "benchmark", **decontamination_defaults
    )
    add_command(
        "remove-repeats",
        _remove_repeated_passages,
        words=repeated_passages.WINDOW_WORDS,
    )
    add_command("count-tokens", _count_tokens, "model")
    add_command("encode", _encode, "tokenizer")
    add_command("decode", _decode, "tokenizer")
    add_command("format-chats", _format_chats, "tokenizer", **vars(TokenBudget()))
    add_command("shard", _shard, "columns", target_bytes=1 << 30)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command. The output path must not exist, so existing data is never overwritten."""
    options = _build_parser().parse_args(argv)
    options.run(build_session().read.parquet(options.table), options)
