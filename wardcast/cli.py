"""The command line: run a study on CSV files, score new records, or run a ready-made job."""

from __future__ import annotations

import argparse
import inspect
import json
import pkgutil
from collections.abc import Callable, Sequence
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from wardcast import queries
from wardcast.models.catalog import FAMILIES, GRIDS, families
from wardcast.operators.bootstrap import RESAMPLES
from wardcast.operators.neighbours import APPROXIMATE, EXACT
from wardcast.operators.splitting import Sites
from wardcast.plans.comparison import Evaluation
from wardcast.plans.design import Design
from wardcast.plans.study import Study, score_deliveries
from wardcast.runtime import SEED, build_session
from wardcast.sources.csv_files import infer_schema, read_lines
from wardcast.sources.outputs import Run, write_table
from wardcast.sources.tables import ADMISSIONS_SCHEMA


def get_builtin_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions in ``wardcast.queries``, keyed by name."""
    names = [module.name for module in pkgutil.iter_modules(queries.__path__)]
    modules = [
        import_module(f"{queries.__name__}.{name}")
        for name in names
        if "_sql" not in name
    ]
    return {
        name: job
        for module in modules
        for name, job in inspect.getmembers(module, inspect.isfunction)
        if job.__module__ == module.__name__ and not name.startswith("_")
    }


def _run_study(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    lines_df = read_lines(spark, options.csv, options.encoding)
    schema = infer_schema(lines_df) if options.infer_schema else ADMISSIONS_SCHEMA
    features = options.features
    if options.infer_schema and not features:
        features = [name for name in schema.names if name != "row_id"]
    sites = map(
        tuple, (options.study_sites, options.internal_sites, options.external_sites)
    )
    design = Design(
        label=options.label,
        sites=Sites(*sites, options.site_column),
        features=features and tuple(features),
        search=APPROXIMATE if options.approximate else EXACT,
        seed=options.seed,
    )
    evaluation = Evaluation(options.resamples, options.refits)
    study = Study(
        design, families(*options.families), GRIDS | options.grids, evaluation
    )
    writer = Run.start(spark, options.output, options.run_id)
    print(f"Writing run {writer.run_id} to {writer.folder}")
    return study.run(lines_df, writer, schema).select(
        "model", "split", "params", "auroc", "f_score"
    )


def _score(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    lines_df = read_lines(spark, options.csv, options.encoding)
    writer = Run.start(spark, options.study_output, options.run_id)
    return score_deliveries(lines_df, writer, options.model, options.output)


def _run_job(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    job = get_builtin_jobs()[options.name]
    accepts_output = "output" in inspect.signature(job).parameters
    result_df = job(
        spark,
        options.data_dir,
        **({"output": options.output} if accepts_output else {}),
    )
    return (
        write_table(result_df, options.output, "result")
        if options.output
        else result_df
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="wardcast", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    study = subparsers.add_parser("study", help="run a whole study on CSV files")
    study.set_defaults(command=_run_study)
    study.add_argument("csv", help="a headed CSV file, a folder of them, or a pattern")
    study.add_argument("output", help="the folder that gets one subfolder per run")
    study.add_argument("--run-id", help="the stamp of a stopped run to finish")
    study.add_argument("--encoding", default="UTF-8")
    study.add_argument(
        "--infer-schema", action="store_true", help="take columns from the files"
    )
    study.add_argument("--label", default=Design.label, help="the outcome column")
    study.add_argument(
        "--features", nargs="+", help="default: x_..., or all inferred columns"
    )
    study.add_argument("--site-column", default=Sites.column)
    study.add_argument("--study-sites", nargs="+", type=int, default=Sites.study)
    study.add_argument("--internal-sites", nargs="+", type=int, default=Sites.internal)
    study.add_argument("--external-sites", nargs="+", type=int, default=Sites.external)
    study.add_argument(
        "--families", nargs="+", choices=list(FAMILIES), default=list(FAMILIES)
    )
    study.add_argument(
        "--grids", type=json.loads, default={}, help="JSON grids to use instead"
    )
    study.add_argument("--resamples", type=int, default=RESAMPLES)
    study.add_argument("--refits", type=int, default=RESAMPLES)
    study.add_argument(
        "--approximate", action="store_true", help="use nearly nearest neighbours"
    )
    study.add_argument("--seed", type=int, default=SEED)

    score = subparsers.add_parser(
        "score", help="score raw CSV records with a study's model"
    )
    score.set_defaults(command=_score)
    for name in ("csv", "study_output", "run_id", "model", "output"):
        score.add_argument(name)
    score.add_argument("--encoding", default="UTF-8")

    job = subparsers.add_parser(
        "job", help="run a ready-made job on a folder of study tables"
    )
    job.set_defaults(command=_run_job)
    job.add_argument("name", choices=sorted(get_builtin_jobs()), metavar="name")
    job.add_argument("data_dir")
    job.add_argument(
        "--output", help="where to write the result and the job's other outputs"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and show the first rows of its result."""
    options = _build_parser().parse_args(argv)
    options.command(build_session(), options).show(40, truncate=60)
