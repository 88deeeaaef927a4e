"""Token counting for length budgets that do not need token ids."""

from __future__ import annotations

import json
import re
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

from tiktoken import Encoding
from tokenizers import Tokenizer

from wardcast.llm.bpe import (
    WORD_PATTERN,
    is_plain_byte_bpe,
    load_tokenizer,
    piece_to_bytes,
)

# tiktoken's rank-based merging can be quadratic in word length, and its regex engine has a bounded
# stack, so texts with more characters than this fall back to the original tokenizer.
RANK_ENCODING_LENGTH_LIMIT = 20_000

_CONTROL_TOKEN_PATTERN = re.compile(r"<\|\w+\|>")


def _is_plain_control_token(token: dict) -> bool:
    is_context_sensitive = token["lstrip"] or token["rstrip"] or token["single_word"]
    return not is_context_sensitive and bool(
        _CONTROL_TOKEN_PATTERN.fullmatch(token["content"])
    )


def _can_merge_by_rank(tokenizer: Tokenizer, config: dict) -> bool:
    """Check whether rank-based merging (lowest id first) reproduces the tokenizer's output.

    This holds if ids follow the merge order and every piece encodes to itself as a single token.
    """
    if not is_plain_byte_bpe(config) or not all(
        map(_is_plain_control_token, config["added_tokens"])
    ):
        return False
    vocabulary = config["model"]["vocab"]
    pieces = vocabulary.keys() - {token["content"] for token in config["added_tokens"]}
    merged_ids = [vocabulary[left + right] for left, right in config["model"]["merges"]]
    return (
        sum(len(piece) == 1 for piece in pieces) == 256
        and all(prev_id < next_id for prev_id, next_id in pairwise(merged_ids))
        and all(len(tokenizer.model.tokenize(piece)) == 1 for piece in pieces)
    )


@dataclass(frozen=True)
class TokenCounter:
    """Counts the tokens a tokenizer produces for a text, without adding special tokens.

    When the merge ``ranks`` fully describe the tokenizer, tiktoken gives the same count several
    times faster. A broadcast counter builds its encoders once per worker.
    """

    definition: str
    ranks: dict[bytes, int]
    controls: dict[str, int]

    @classmethod
    def of(cls, tokenizer: Tokenizer) -> TokenCounter:
        """Create a counter for any type of tokenizer."""
        definition = tokenizer.to_str()
        config = json.loads(definition)
        if not _can_merge_by_rank(tokenizer, config):
            return cls(definition, {}, {})
        control_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        vocabulary = config["model"]["vocab"].items()
        ranks = {
            piece_to_bytes(piece): rank
            for piece, rank in vocabulary
            if piece not in control_tokens
        }
        return cls(definition, ranks, control_tokens)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        return load_tokenizer(self.definition)

    @cached_property
    def _by_rank(self) -> Encoding:
        pattern = WORD_PATTERN.removeprefix("(?U)")
        return Encoding(
            "",
            pat_str=pattern,
            mergeable_ranks=self.ranks,
            special_tokens=self.controls,
        )

    def count(self, text: str) -> int:
        """Return the token count of the full text."""
        if self.ranks and len(text) <= RANK_ENCODING_LENGTH_LIMIT:
            return len(
                self._by_rank.encode(text, allowed_special="all", disallowed_special=())
            )
        return len(
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0]
        )
