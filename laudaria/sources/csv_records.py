"""Split CSV files into records, each paired with its own file's header.

Spark's CSV reader applies one schema to all files by position, cannot distinguish a missing value
from an empty one, and reads a multiline file in a single task, so this module uses column expressions.

All functions share one grammar. A quote opens a value only at the start of a field; inside it, a
doubled quote is an escaped quote and a single quote character closes it. Any other quote is a literal.

Each record is a row with its raw text (`registro`), its record number (`numero`), a completeness flag
(`_whole`) and the file's lowercased column names (`_header`). The header is record 0 and is emitted
even for an empty file.
"""

from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from laudaria.plans.evaluation import compute_once
from laudaria.plans.skew import look_up, salted_lookup_join
from laudaria.plans.workspace import materialize
from laudaria.session import unless_set

# An unclosed quote would consume the rest of the file, so records larger than this are
# split into chunks that are marked as incomplete.
MAX_RECORD_BYTES = 64 * 1024 * 1024

_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_OPEN_COST_KEY = "spark.sql.files.openCostInBytes"

_QUOTED_CONTENT_PATTERN = r'[^"]*+(?:""[^"]*+)*+'
_CLOSED_VALUE_PATTERN = rf'(?>"{_QUOTED_CONTENT_PATTERN}"|(?!"))[^,\n]*+'
_VALUE_PATTERN = rf'(?>{_CLOSED_VALUE_PATTERN}|"{_QUOTED_CONTENT_PATTERN})'
_RECORD_PATTERN = rf"(?=[^\n]){_VALUE_PATTERN}(?:,{_VALUE_PATTERN})*+"
_UNCLOSED_QUOTE_PATTERN = (
    rf'\A(?:{_CLOSED_VALUE_PATTERN},)*+"{_QUOTED_CONTENT_PATTERN}\z'
)

_SPLIT_KEYS = ("arquivo", "split")


def tune_for_small_files(spark: SparkSession) -> AbstractContextManager:
    """Return a context manager that configures Spark to list and read many files per task.

    By default Spark lists each subfolder in a separate task and assigns every file an open cost of 4 MB.
    """
    return unless_set(
        spark,
        {
            _LISTING_PARALLELISM_KEY: str(spark.sparkContext.defaultParallelism),
            _OPEN_COST_KEY: "128k",
        },
    )


def read_records(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read the records of all files at `path`, with the source file URI in `arquivo`.

    Uncompressed files are read in splits. Compressed files are detected by extension and decompressed.
    """
    with tune_for_small_files(spark):
        text_df = spark.read.text(path, lineSep="\n", recursiveFileLookup=True)
        lines = materialize(_scan_both_quote_states(text_df), "csv-lines")
    records = materialize(
        _assemble_records(
            look_up(lines, _compute_split_start_states(lines), _SPLIT_KEYS, "inner")
        ),
        "csv-records",
    )

    header_records = records.filter((F.col("numero") == 0) & (F.col("piece") == 0))
    headers = header_records.select(
        "arquivo", _parse_header(F.col("registro")).alias("_header")
    )
    empty_files = (
        _list_input_files(text_df)
        .join(header_records, "arquivo", "anti")
        .withColumns({"numero": F.lit(0), "_header": _parse_header(F.lit(None))})
    )
    with_header_df = salted_lookup_join(records.drop("piece"), headers, ["arquivo"])
    return with_header_df.unionByName(empty_files, allowMissingColumns=True)


def split_into_records(files: DataFrame) -> DataFrame:
    """Explode the file content in `conteudo` into one row per record, keeping the other columns."""
    content = F.regexp_replace("conteudo", "\\A\N{BYTE ORDER MARK}", "")
    text = F.replace(content, F.lit("\r\n"), F.lit("\n"))
    with_records_df = compute_once(
        files, {"_records": F.regexp_extract_all(text, F.lit(_RECORD_PATTERN), 0)}
    )
    with_header_df = compute_once(
        with_records_df, {"_header": _parse_header(F.get("_records", 0))}
    )
    return (
        with_header_df.select(
            "*", F.posexplode_outer("_records").alias("numero", "registro")
        )
        .withColumn("numero", F.coalesce(F.col("numero").cast("bigint"), F.lit(0)))
        .withColumn("_whole", ~F.col("registro").rlike(_UNCLOSED_QUOTE_PATTERN))
        .drop("conteudo", "_records")
    )


def parse_record_values(record: Column) -> Column:
    """Parse a record into an array of unquoted values; empty values become null."""

    def unquote(value: Column) -> Column:
        inner, rest = (
            F.regexp_extract(value, rf'(?s)\A"({_QUOTED_CONTENT_PATTERN})"?(.*)', group)
            for group in (1, 2)
        )
        unquoted = F.concat(F.replace(inner, F.lit('""'), F.lit('"')), rest)
        return F.when(
            ~value.isin("", '""'),
            F.when(value.startswith('"'), unquoted).otherwise(value),
        )

    return F.transform(
        F.regexp_extract_all(
            F.concat(F.lit(","), record), F.lit(f",({_VALUE_PATTERN})")
        ),
        unquote,
    )


def _scan_both_quote_states(text_df: DataFrame) -> DataFrame:
    """Add two parse states to each line, assuming its split starts `outside` or `inside` quotes.

    A parse state holds whether the line ends inside quotes (`open`), the number of records `started`
    in the split so far, and the byte offset within the split at which the last one started (`since`).
    """
    line = F.col("line")
    running_window = (
        Window.partitionBy(*_SPLIT_KEYS)
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    split_window = Window.partitionBy(*_SPLIT_KEYS).orderBy("place")
    lines = text_df.select(
        F.col("_metadata.file_path").alias("arquivo"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("place"),
        F.regexp_replace("value", r"\r\z", "").alias("line"),
    ).withColumns(
        {
            "outside": line.rlike(_UNCLOSED_QUOTE_PATTERN),
            "inside": F.concat(F.lit('"'), line).rlike(_UNCLOSED_QUOTE_PATTERN),
        }
    )
    starts_open = {"outside": False, "inside": True}
    quote_states = {
        name: _quote_state_after(
            F.col("outside"), F.col("inside"), is_open, running_window
        )
        for name, is_open in starts_open.items()
    }
    line_bytes = F.octet_length(line) + 1

    def build_parse_state(name: str) -> Column:
        starts_record = ~F.lag(name, default=starts_open[name]).over(split_window) & (
            line != ""
        )
        return F.struct(
            F.col(name).alias("open"),
            F.count_if(starts_record).over(running_window).alias("started"),
            F.max(F.when(starts_record, F.col("bytes") - line_bytes))
            .over(running_window)
            .alias("since"),
        )

    with_states_df = lines.withColumns(
        quote_states | {"bytes": F.sum(line_bytes).over(running_window)}
    )
    is_last = F.lead("place").over(split_window).isNull()
    return with_states_df.withColumns(
        {name: build_parse_state(name) for name in starts_open} | {"is_last": is_last}
    )


def _quote_state_after(
    if_outside: Column, if_inside: Column, starts_open: bool, window: WindowSpec
) -> Column:
    """Return whether a quote is open after the rows in `window`, given each row's state transitions.

    A row preserves the state, toggles it, or resets it to a fixed value. The result is therefore the
    value of the last reset, with all subsequent toggles applied.
    """
    toggle_count = F.count_if(if_outside & ~if_inside).over(window)
    reset_value = F.when(if_outside == if_inside, if_outside.cast("int") + toggle_count)
    return (
        F.coalesce(
            F.last(reset_value, ignorenulls=True).over(window), F.lit(int(starts_open))
        )
        + toggle_count
    ) % 2 == 1


def _select_parse_state() -> Column:
    return F.when(F.col("starts_open"), F.col("inside")).otherwise(F.col("outside"))


def _compute_split_start_states(lines: DataFrame) -> DataFrame:
    """Compute each split's start state from the file's preceding splits, shuffling only their last lines."""
    preceding_splits = (
        Window.partitionBy("arquivo")
        .orderBy("split")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    state = _select_parse_state()
    return (
        lines.filter("is_last")
        .withColumn(
            "starts_open",
            _quote_state_after(
                F.col("outside.open"), F.col("inside.open"), False, preceding_splits
            ),
        )
        .withColumn("bytes_before", F.zeroifnull(F.sum("bytes").over(preceding_splits)))
        .select(
            *_SPLIT_KEYS,
            "starts_open",
            "bytes_before",
            F.zeroifnull(F.sum(state["started"]).over(preceding_splits)).alias(
                "started_before"
            ),
            F.max(F.col("bytes_before") + state["since"])
            .over(preceding_splits)
            .alias("since_before"),
        )
    )


def _assemble_records(lines: DataFrame) -> DataFrame:
    """Group lines joined with their split's start state into records, chunking oversized ones by `piece`."""
    state = _select_parse_state()
    split_offset = F.col("bytes_before")
    end_offset = split_offset + F.col("bytes")
    record_bytes = end_offset - F.coalesce(
        split_offset + state["since"], "since_before"
    )
    sorted_lines = F.sort_array(
        F.collect_list(F.struct(end_offset, "line", state["open"].alias("open")))
    )
    return (
        lines.filter(state["open"] | (F.col("line") != ""))
        .groupBy(
            "arquivo",
            (F.col("started_before") + state["started"] - 1).alias("numero"),
            F.floor(record_bytes / MAX_RECORD_BYTES).alias("piece"),
        )
        .agg(
            F.array_join(sorted_lines["line"], "\n").alias("registro"),
            (
                ~F.element_at(sorted_lines["open"], -1)
                & (F.max(record_bytes) < MAX_RECORD_BYTES)
            ).alias("_whole"),
        )
    )


def _list_input_files(text_df: DataFrame) -> DataFrame:
    """List the URI (`arquivo`) of every input file, including empty files that produce no rows.

    The DataFrame is built from Spark's file index in the JVM, so the paths never pass through Python.
    """
    spark = text_df.sparkSession
    paths = spark._jvm.scala.Predef.genericWrapArray(text_df._jdf.inputFiles()).toSeq()
    paths_dataset = spark._jsparkSession.createDataset(
        paths, spark._jvm.org.apache.spark.sql.Encoders.STRING()
    )
    return DataFrame(paths_dataset.toDF(), spark).select(
        F.regexp_replace("value", r"^(\w+):///", "$1:/").alias("arquivo")
    )


def _parse_header(header: Column) -> Column:
    names = parse_record_values(F.lower(F.coalesce(header, F.lit(""))))
    return F.transform(names, lambda name: F.coalesce(name, F.lit("")))
