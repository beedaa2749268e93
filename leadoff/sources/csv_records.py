"""Parallel reading of complete records from large CSV files with line breaks in quoted fields.

Spark parses a multiline CSV file in a single task, because a task starting mid-file cannot know
whether it is inside quotes. However, the final quote state of any range of lines can be computed
for both initial states, and these transitions compose. One narrow pass therefore finds the initial
state of each file split. Lines that continue a record from an earlier split are reassigned to that
split, and all splits then assemble their records in parallel.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from leadoff.operators.columns import quoted
from leadoff.operators.joins import broadcast_if_small
from leadoff.sources.schemas import ddl
from leadoff.workspace import materialize

RECORD = "_record"
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|(?!"))[^,]*+'
_ENDS_OUTSIDE_QUOTES_PATTERN = rf"^{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"
_SPLIT_KEY = ["file", "split"]


def has_unclosed_quote(line: Column) -> Column:
    """Check if a record's first line ends inside quotes. Quotes open only at a field's start."""
    return F.when(
        line.contains('"'), ~line.rlike(_ENDS_OUTSIDE_QUOTES_PATTERN)
    ).otherwise(False)


def read_multiline_records(
    spark: SparkSession,
    paths: Sequence[str],
    partition_columns: Mapping[str, str],
    **options,
) -> DataFrame:
    """Return one row per non-header record, with RECORD, `_metadata` and `partition_columns`.

    A record belongs to the split it starts in, and a split's records stay together and in order,
    as in a file scan. Blank lines between records are skipped. Unless `lineSep` is set, each file's
    line ending (LF or CRLF) is detected from its header and normalized to LF inside quotes.
    """
    line_sep = options.get("lineSep")
    schema = ddl({RECORD: "string", **partition_columns})
    options = options | {"lineSep": line_sep or "\n"}
    lines = _annotate_lines(spark.read.load(list(paths), "text", schema, **options))
    joined = lines.join(
        broadcast_if_small(_summarize_splits(lines, detects=not line_sep)), _SPLIT_KEY
    )

    is_continuation = F.expr(
        "begins_inside AND (first_close IS NULL OR place <= first_close)"
    )
    assigned = joined.withColumn(
        "owner", F.when(is_continuation, F.col("opener")).otherwise(F.col("split"))
    )
    line_window = Window.partitionBy("file", "owner").orderBy("split", "place")
    assigned = assigned.withColumn(
        "ends_inside", _ends_inside_quotes(line_window, at_first=False)
    )
    assigned = assigned.withColumn(
        "begins", ~F.lag("ends_inside", 1, False).over(line_window)
    )

    line = F.expr(
        r"if(is_crlf AND endswith(line, '\r'), left(line, length(line) - 1), line)"
    )
    line_struct = F.struct("split", "place", line.alias("line"), "origin")
    is_header = F.expr("split = header.split AND place = header.place")
    numbered = assigned.withColumn("number", F.count_if("begins").over(line_window))
    records = numbered.groupBy("file", "owner", "number").agg(
        F.sort_array(F.collect_list(line_struct)).alias("parts"),
        F.max(is_header).alias("is_header"),
    )
    records = records.filter("NOT is_header").sortWithinPartitions(
        "file", "owner", "number"
    )
    record_text = F.array_join("parts.line", options["lineSep"]).alias(RECORD)
    records = records.select(record_text, F.col("parts")[0]["origin"].alias("origin"))
    return materialize(records.select(RECORD, "origin.*").filter(F.col(RECORD) != ""))


def _annotate_lines(text_df: DataFrame) -> DataFrame:
    """Add each line's position and whether it ends inside quotes, for both initial quote states."""
    line = F.col(RECORD)
    has_quote = F.col(RECORD).contains('"')
    quote_prefixed = F.concat(F.lit('"'), line)
    return text_df.select(
        F.xxhash64("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("place"),
        line.alias("line"),
        F.struct("_metadata", *map(quoted, text_df.columns[1:])).alias("origin"),
        has_unclosed_quote(line).alias("from_outside"),
        (~has_quote | has_unclosed_quote(quote_prefixed)).alias("from_inside"),
    )


def _summarize_splits(lines: DataFrame, detects: bool) -> DataFrame:
    """Return one row per split, with its file's `header` position and `is_crlf` flag.

    If `begins_inside` is true, the split's lines through `first_close` (all of them if it is null)
    continue a record that starts in the `opener` split.
    """
    cr_offset = F.expr(r"nullif(instr(line, '\r'), 0) - length(line)").alias(
        "first_return"
    )
    non_blank_line = F.when(
        ~F.col("line").isin("", "\r"), F.struct("split", "place", cr_offset)
    )
    # Collapse lines that preserve the quote state into a single step that sorts first.
    step = F.expr("if(from_inside AND NOT from_outside, -1, place)").alias("step")
    transitions = lines.groupBy(*_SPLIT_KEY, step, "from_outside", "from_inside")
    split_window = Window.partitionBy(*_SPLIT_KEY).orderBy("step")
    states = transitions.agg(F.min(non_blank_line).alias("first_line")).withColumns(
        {
            "if_outside": _ends_inside_quotes(split_window, False),
            "if_inside": _ends_inside_quotes(split_window, True),
        }
    )
    splits = states.groupBy(*_SPLIT_KEY).agg(
        F.max_by("if_outside", "step").alias("from_outside"),
        F.max_by("if_inside", "step").alias("from_inside"),
        F.expr("min(step) FILTER (WHERE NOT if_inside)").alias("first_close"),
        F.min("first_line").alias("first_line"),
    )

    file_window = Window.partitionBy("file")
    ordered_file_window = file_window.orderBy("split")
    splits = splits.withColumn(
        "ends_inside", _ends_inside_quotes(ordered_file_window, at_first=False)
    )
    splits = splits.withColumn(
        "begins_inside", F.lag("ends_inside", 1, False).over(ordered_file_window)
    )
    splits = splits.withColumn("header", F.min("first_line").over(file_window))
    candidate_split = F.expr(
        "if(NOT begins_inside OR first_close IS NOT NULL, split, NULL)"
    )
    start_split = F.max(candidate_split).over(
        ordered_file_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_crlf = _is_crlf(F.col("header.first_return")) if detects else F.lit(False)
    summary_columns = (
        "begins_inside",
        "first_close",
        "header",
        start_split.alias("opener"),
    )
    return splits.select(*_SPLIT_KEY, *summary_columns, is_crlf.alias("is_crlf"))


def _ends_inside_quotes(window: WindowSpec, at_first: bool) -> Column:
    """Return the quote state after each row, starting from the initial state `at_first`.

    A row's `from_outside` and `from_inside` either preserve, toggle or unconditionally set the
    state. The result is the most recently set state, inverted once for each toggle since.
    """
    running_window = window.rowsBetween(Window.unboundedPreceding, 0)
    from_outside = F.col("from_outside")
    from_inside = F.col("from_inside")
    toggle_parity = (
        F.count_if(from_outside & ~from_inside).over(running_window) % 2 == 1
    )
    last_set = F.last(
        F.when(from_outside == from_inside, from_outside != toggle_parity),
        ignorenulls=True,
    ).over(running_window)
    return F.coalesce(last_set, F.lit(at_first)) != toggle_parity


def _is_crlf(cr_offset: Column) -> Column:
    """Detect CRLF from the offset of a header's first CR relative to its last character."""
    bare_cr_error = F.raise_error(
        F.lit("give the line end of a large CSV file with bare returns")
    )
    return F.when(cr_offset < 0, bare_cr_error).otherwise(cr_offset.isNotNull())
