"""Run the jobs and queries from a shell or a scheduler."""

import argparse
import json
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame

from laudaria.jobs import batches, curate, deliver, retry, structure
from laudaria.models.hosted import configured_service
from laudaria.models.instructions import build_default_endpoint
from laudaria.models.requests import Endpoint
from laudaria.models.sharing import DeduplicatingModel
from laudaria.operators import quality
from laudaria.queries.catalog import all_queries
from laudaria.queries.folder import DEFAULT_MODEL, DataFolder
from laudaria.session import get_or_create_session
from laudaria.sources.csv_exports import with_extra_columns
from laudaria.sources.result_table import recover_pending_writes, save_results
from laudaria.streaming.structuring import structure_csv_arrivals
from laudaria.template import Template

Options = argparse.Namespace

_OPTIONS = {
    "--data": {"help": "folder with the template, vocabulary and endpoints"},
    "--template": {
        "type": Path,
        "help": "the template as a sample JSON document, instead of a table",
    },
    "--instructions": {
        "type": Path,
        "help": "a text file that replaces the prompt's instructions",
    },
    "--csv": {"required": True, "help": "a CSV export, or a folder of them"},
    "--table": {"required": True, "help": "the result table"},
    "--folder": {"required": True, "help": "where the job keeps its files"},
    "--model": {"default": DEFAULT_MODEL, "help": "the model's name"},
    "--replay": {
        "action": "store_true",
        "help": "answer from the call log, without a service",
    },
    "--share-calls": {
        "action": "store_true",
        "help": "make one call per distinct text",
    },
    "--day": {"type": date.fromisoformat, "help": "only the failures of this UTC day"},
    "--files-per-batch": {
        "type": int,
        "default": 100,
        "help": "files in each saved batch",
    },
    "--batch-size": {
        "type": int,
        "default": batches.BATCH_SIZE,
        "help": "records in each batch",
    },
    "--batches-at-once": {
        "type": int,
        "default": batches.MAX_CONCURRENT_BATCHES,
        "help": "batches saved together",
    },
    "--max-batches": {
        "type": int,
        "help": "end after this many batches; the next start goes on",
    },
    "--fallback": {
        "action": "append",
        "default": [],
        "help": "a model to try next; may be repeated",
    },
    "--attempts": {"type": int, "default": 2, "help": "tries with each model"},
    "--into": {"required": True, "help": "the table to replace with the outcome"},
    "--output": {
        "help": "write the result to this new Parquet folder instead of showing it"
    },
}
_MODEL_OPTION_FLAGS = (
    "--table",
    "--data",
    "--template",
    "--instructions",
    "--model",
    "--replay",
    "--share-calls",
)


def _data(options: Options) -> DataFolder:
    if not options.data:
        raise SystemExit("This needs --data")
    return DataFolder(options.spark, options.data)


def _load_template(options: Options) -> Template:
    if options.template:
        return Template.from_notation(json.loads(options.template.read_text("utf-8")))
    return _data(options).template()


def _resolve_endpoint(
    options: Options, model_name: str, template: Template
) -> Endpoint:
    endpoint = (
        _data(options).endpoint(model_name)
        if options.data
        else build_default_endpoint(model_name, template)
    )
    if options.instructions:
        return endpoint._replace(instrucoes=options.instructions.read_text("utf-8"))
    return endpoint


def _build_model_kwargs(options: Options) -> dict:
    model = (
        _data(options).recorded_model()
        if options.replay
        else configured_service(options.spark)
    )
    if model is None:
        raise SystemExit(
            "Set spark.laudaria.model.url, or pass --replay to use the call log"
        )
    template = _load_template(options)
    return {
        "table": options.table,
        "model": DeduplicatingModel(model) if options.share_calls else model,
        "endpoint": _resolve_endpoint(options, options.model, template),
        "template": template,
    }


def _show_run_stats(results: DataFrame) -> None:
    quality.run_stats(results).show()


def _structure(options: Options) -> None:
    """Structure CSV exports with a model and overwrite the result table."""
    model_kwargs = _build_model_kwargs(options)
    _show_run_stats(
        structure.structure_csv_files(options.spark, options.csv, **model_kwargs)
    )


def _structure_offline(options: Options) -> None:
    """Structure CSV exports with rule-based extraction and overwrite the result table."""
    vocabulary = _data(options).vocabulary()
    template = _load_template(options)
    records = structure.ingest_csv(
        options.spark, options.csv, f"{options.table}_rejeitados"
    )
    results = structure.structure_offline(
        with_extra_columns(records), options.table, vocabulary, template
    )
    _show_run_stats(results)


def _structure_new(options: Options) -> None:
    """Incrementally structure new CSV exports and append to the result table."""
    source_args = (options.spark, options.csv, options.folder, options.files_per_batch)
    _show_run_stats(
        structure_csv_arrivals(*source_args, **_build_model_kwargs(options))
    )


def _structure_large(options: Options) -> None:
    """Structure one large CSV export in batches, resuming after the last saved batch."""
    batch_kwargs = {
        name: getattr(options, name)
        for name in ("batch_size", "batches_at_once", "max_batches")
    }
    _show_run_stats(
        batches.structure_in_batches(
            options.spark, options.csv, **_build_model_kwargs(options), **batch_kwargs
        )
    )


def _structure_retrying(options: Options) -> None:
    """Structure CSV exports with retries and fallback models, and overwrite the result table."""
    model_kwargs = _build_model_kwargs(options)
    model = model_kwargs["model"]
    template = model_kwargs["template"]
    endpoints = [
        _resolve_endpoint(options, name, template)
        for name in (options.model, *options.fallback)
    ]
    reports = with_extra_columns(
        structure.ingest_csv(options.spark, options.csv, f"{options.table}_rejeitados")
    )
    save_results(
        retry.retry_with_fallback(
            reports, model, endpoints, options.attempts, template
        ),
        options.table,
    )
    _show_run_stats(options.spark.table(options.table))


def _recover(options: Options) -> None:
    """Complete an interrupted write to the result table without calling the model."""
    recover_pending_writes(options.spark, options.table)
    _show_run_stats(options.spark.table(options.table))


def _mend(options: Options) -> None:
    """Repair the result table's documents where it is safe to, and quarantine those still invalid."""
    valid_df, invalid_df = curate.save_repaired(
        options.spark.table(options.table), options.into, _load_template(options)
    )
    print(f"{valid_df.count()} valid, {invalid_df.count()} set aside")


def _close_review(options: Options) -> None:
    """Merge the doctors' reviews into one final row per visit."""
    results = options.spark.table(options.table)
    reviews = _data(options).table("doctor_reviews")
    curate.save_reviewed(
        results, reviews, options.into, _load_template(options)
    ).groupBy("situacao").count().show()


def _reprocess(options: Options) -> None:
    """Resend the result table's failed rows to the model."""
    model_kwargs = _build_model_kwargs(options)
    _show_run_stats(
        structure.reprocess_failures(options.spark, day=options.day, **model_kwargs)
    )


def _report(options: Options) -> None:
    """Save and show the closing report for the result table."""
    for report_df in deliver.build_closing_report(options.spark, options.table):
        report_df.orderBy(report_df.columns[:2]).show(100, truncate=60)


def _check(options: Options) -> None:
    """Fail unless the result table meets the targets for success rate and confidence."""
    gates = quality.quality_gates(options.spark.table(options.table)).first()
    print(*(f"{name}: {value}" for name, value in gates.asDict().items()), sep="\n")
    if not gates["aprovado"]:
        raise SystemExit(1)


def _export_review(options: Options) -> None:
    """Export the suspicious, failed and sampled visits for doctors to review."""
    exported_df = deliver.export_for_review(
        options.spark.table(options.table), options.folder
    )
    print(f"{exported_df.count()} rows exported")


def _query(options: Options) -> None:
    """Run a predefined query over a data folder."""
    result = all_queries()[options.name](options.spark, options.data)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(50, truncate=40)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="laudaria", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable[[Options], None], *flags: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for flag in flags:
            subparser.add_argument(flag, **_OPTIONS[flag])
        return subparser

    add_command("structure", _structure, "--csv", *_MODEL_OPTION_FLAGS)
    add_command(
        "structure-offline",
        _structure_offline,
        "--csv",
        "--table",
        "--data",
        "--template",
    )
    add_command(
        "structure-new",
        _structure_new,
        "--csv",
        "--folder",
        "--files-per-batch",
        *_MODEL_OPTION_FLAGS,
    )
    batch_flags = ("--batch-size", "--batches-at-once", "--max-batches")
    add_command(
        "structure-large", _structure_large, "--csv", *batch_flags, *_MODEL_OPTION_FLAGS
    )
    add_command(
        "structure-retrying",
        _structure_retrying,
        "--csv",
        "--fallback",
        "--attempts",
        *_MODEL_OPTION_FLAGS,
    )
    add_command("recover", _recover, "--table")
    add_command("mend", _mend, "--table", "--into", "--data", "--template")
    add_command(
        "close-review", _close_review, "--table", "--into", "--data", "--template"
    )
    add_command("reprocess", _reprocess, "--day", *_MODEL_OPTION_FLAGS)
    add_command("report", _report, "--table")
    add_command("check", _check, "--table")
    add_command("export-review", _export_review, "--table", "--folder")
    queries = all_queries()
    query_parser = add_command("query", _query, "--data", "--output")
    query_parser.add_argument(
        "name", choices=queries, metavar="name", help="one of the queries below"
    )
    query_parser.formatter_class = argparse.RawDescriptionHelpFormatter
    query_parser.epilog = "\n".join(
        f"{name:26} {query.__doc__.splitlines()[0]}" for name, query in queries.items()
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command line and run the command."""
    options = _build_parser().parse_args(argv)
    options.spark = get_or_create_session()
    options.run(options)
