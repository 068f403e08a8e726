"""Parallel CSV reader that supports quoted values spanning multiple lines.

Spark's built-in reader either splits multiline records or reads each file in a single task, where an
unclosed quote consumes the rest of the file. Here, a first pass records only the lines that affect
quote state, which identifies the lines of each multiline record. Only those lines are shuffled; all
others become records directly from the scan. A quote that is never properly closed corrupts only its own line.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardhouse.functions.columns import ColumnOrName, as_column
from wardhouse.functions.csv_fields import (
    STANDARD_CSV,
    CsvDialect,
    count_fields,
    parse_header,
    has_unclosed_quote,
)
from wardhouse.operators.frames import union_all
from wardhouse.sources.filesystem import Folder
from wardhouse.sources.scratch import ScratchFolder

# A page is a chunk of at most 65,536 consecutive lines from one file, read by a single task.
_PAGE_KEYS = ["target_table", "path", "block", "page"]
_PAGE_BITS = 16

# Bit flags for a line's effect on quote state. _OPENS applies if the line starts a record;
# _CLOSES (well-formed) or _BREAKS (malformed) applies if a quote is already open.
_OPENS, _CLOSES, _BREAKS = 1, 2, 4

_MIN_PARTITIONS_CONF = "spark.sql.files.minPartitionNum"


class CsvRecords:
    """Reader for CSV files with headers. ``paths`` is keyed by target table; file names are relative to ``root``."""

    def __init__(
        self,
        scratch: ScratchFolder,
        root: str,
        paths: Mapping[str, Sequence[str]],
        dialect: CsvDialect = STANDARD_CSV,
    ):
        spark, self._dialect = scratch.spark, dialect
        # Pin the minimum partition count so every scan gets the same file splits, even if the executor count changes.
        spark.conf.set(
            _MIN_PARTITIONS_CONF,
            spark.conf.get(_MIN_PARTITIONS_CONF, None)
            or spark.sparkContext.defaultParallelism,
        )
        self._scans = {
            table: _scan(spark.read.text(list(paths[table]), lineSep="\n"), table)
            for table in paths
        }
        self._pages = scratch.keep(
            self._find_pages(Folder(spark, root).absolute_path()), "pages"
        )

        self._continued = self._stitched = None
        if not self._pages.filter(
            F.exists("marks", lambda mark: _has(mark["kind"], _OPENS))
        ).isEmpty():
            self._continued = scratch.keep(
                _find_multiline_records(self._pages), "continued"
            )
            self._stitched = scratch.keep(self._stitch(), "stitched")

    def files(self) -> DataFrame:
        """Return one row per file: ``file_name``, ``target_table``, ``header`` and the record count ``data_lines``."""
        count_dfs = [self._pages.select("file_name", "target_table", "header", "lines")]
        if self._stitched is not None:
            count_dfs += [
                self._continued.withColumn("lines", F.lit(-1)),
                self._stitched.withColumn("lines", F.lit(1)),
            ]
        metadata_aggs = [F.max(name).alias(name) for name in ("target_table", "header")]
        return (
            union_all(count_dfs)
            .groupBy("file_name")
            .agg(*metadata_aggs, (F.sum("lines") - 1).alias("data_lines"))
        )

    def of(self, tables: Sequence[str]) -> DataFrame:
        """Return the tables' data records: ``file_name``, ``target_table``, starting ``line_no`` and ``line_text``."""
        records_df = (
            self._lines(tables)
            .filter("line_no > 1")
            .withColumn("line_text", _strip_carriage_return("line_text"))
        )
        if self._stitched is None:
            return records_df.drop("width")
        single_line_df = records_df.drop("width").join(
            self._continued, ["file_name", "line_no"], "left_anti"
        )
        return single_line_df.unionByName(
            self._stitched.filter(F.col("target_table").isin(*tables))
        )

    def _find_pages(self, root: str) -> DataFrame:
        """Return one row per page: file header, position-to-line-number offset (``shift``) and quote markers (``marks``)."""
        line = F.col("line_text")
        quote = self._dialect.quote
        quote_prefixed_line = F.concat(F.lit(quote), _strip_carriage_return(line))
        closes_quote = count_fields(quote_prefixed_line, self._dialect).isNotNull()
        end_flag = (
            F.when(has_unclosed_quote(quote_prefixed_line, self._dialect), 0)
            .when(closes_quote, _CLOSES)
            .otherwise(_BREAKS)
        )
        quote_flags = F.when(
            line.contains(quote),
            _OPENS * has_unclosed_quote(line, self._dialect).cast("int") + end_flag,
        )
        pages_df = (
            union_all(self._scans.values())
            .withColumn("kind", quote_flags)
            .groupBy(_PAGE_KEYS)
            .agg(
                F.count("*").alias("lines"),
                F.max("position").alias("last"),
                F.min_by("line_text", "position").alias("first_line"),
                F.sort_array(
                    F.collect_list(
                        F.when(F.col("kind") > 0, F.struct("position", "kind"))
                    )
                ).alias("marks"),
            )
            .withColumn("marks", F.filter("marks", _affects_quote_state))
        )

        file_window = Window.partitionBy("path").orderBy("block", "page")
        return pages_df.select(
            *_PAGE_KEYS,
            "lines",
            "last",
            "marks",
            _relative_file_path(root).alias("file_name"),
            F.first(parse_header(_strip_carriage_return("first_line"), self._dialect))
            .over(file_window)
            .alias("header"),
            (F.sum("lines").over(file_window) - F.col("last")).alias("shift"),
        )

    def _lines(self, tables: Sequence[str]) -> DataFrame:
        pages_df = self._pages.withColumn("width", F.array_size("header"))
        is_in_page = F.col("position").between(
            F.col("last") - F.col("lines") + 1, F.col("last")
        )
        file_changed_error = F.raise_error(
            F.concat("path", F.lit(" changed while it was being read"))
        )
        line_no = F.when(is_in_page, F.col("position") + F.col("shift")).otherwise(
            file_changed_error
        )
        lines_df = union_all(self._scans[table] for table in tables).join(
            pages_df, _PAGE_KEYS, "left"
        )
        return lines_df.select(
            "file_name", line_no.alias("line_no"), "target_table", "line_text", "width"
        )

    def _stitch(self) -> DataFrame:
        """Concatenate the lines of each multiline record.

        If the resulting field count differs from the header's, an unrelated quote has closed an unclosed
        one. In that case, lines that are complete records on their own are emitted separately.
        """

        def matches_field_count(text: Column) -> Column:
            return count_fields(_strip_carriage_return(text), self._dialect).eqNullSafe(
                F.col("width")
            )

        def concat_lines(lines: Column) -> Column:
            return F.struct(
                F.col("start").alias("line_no"),
                F.concat_ws("\n", lines["line_text"]).alias("line_text"),
            )

        def is_standalone(line: Column) -> Column:
            return F.col("is_misfit") & matches_field_count(line["line_text"])

        lines_df = self._lines(list(self._scans)).join(
            self._continued, ["file_name", "line_no"]
        )
        records_df = lines_df.groupBy(
            "file_name", "target_table", "start", "width"
        ).agg(
            F.sort_array(F.collect_list(F.struct("line_no", "line_text"))).alias(
                "parts"
            )
        )
        flagged_df = records_df.withColumn(
            "is_misfit",
            F.isnotnull("width")
            & ~matches_field_count(concat_lines(F.col("parts"))["line_text"]),
        )
        remainder = concat_lines(F.filter("parts", lambda line: ~is_standalone(line)))
        exploded_df = flagged_df.select(
            "file_name",
            "target_table",
            F.inline(F.array_append(F.filter("parts", is_standalone), remainder)),
        )
        return exploded_df.withColumn("line_text", _strip_carriage_return("line_text"))


def _scan(text_df: DataFrame, table: str) -> DataFrame:
    lines_df = text_df.select(
        F.lit(table).alias("target_table"),
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("position"),
        F.col("value").alias("line_text"),
    )
    return lines_df.withColumn("page", F.shiftright("position", _PAGE_BITS))


def _find_multiline_records(pages_df: DataFrame) -> DataFrame:
    """Return each ``line_no`` that belongs to a multiline record, with the record's ``start`` line.

    The quote state after a line depends on earlier lines only if that line could both close and open
    a quote. A file can therefore be split into independent segments, roughly one per page.
    """

    def get_segment_start(mark: Column) -> Column:
        line_no = mark["position"] + F.col("shift")
        return F.when(_has(mark["kind"], _BREAKS), line_no).when(
            mark["kind"] == _CLOSES, line_no + 1
        )

    preceding_pages_window = (
        Window.partitionBy("path")
        .orderBy("block", "page")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    line_no = F.col("position") + F.col("shift")
    boundary = F.col("cut")
    markers_df = (
        pages_df.withColumn("cut", F.array_min(F.transform("marks", get_segment_start)))
        .withColumn("earlier_cut", F.max(boundary).over(preceding_pages_window))
        .select("*", F.inline("marks"))
        .withColumns(
            {
                "line_no": line_no,
                "stretch": F.when(line_no >= boundary, boundary).otherwise(
                    F.col("earlier_cut")
                ),
            }
        )
        .filter("line_no > 1")
    )

    segment_window = Window.partitionBy("file_name", "stretch").orderBy("line_no")
    opens, closes, breaks = (
        _has(F.col("kind"), flag) for flag in (_OPENS, _CLOSES, _BREAKS)
    )
    # Take the quote state set by the last non-toggling line and flip it once for each toggling line since.
    is_flipped = F.col("is_flipped")
    is_open = F.coalesce(
        F.last(F.when(~(opens & closes), opens != is_flipped), True).over(
            segment_window
        ),
        F.lit(False),
    )
    record_start = F.when(opens & (breaks | ~F.col("was_open")), F.col("line_no"))
    return (
        markers_df.withColumn(
            "is_flipped", F.count_if(opens & closes).over(segment_window) % 2 == 1
        )
        .withColumn("is_open", is_open != is_flipped)
        .withColumn("was_open", F.lag("is_open", 1, False).over(segment_window))
        .withColumn("start", F.max(record_start).over(segment_window))
        .filter(closes & F.col("was_open"))
        .select(
            "file_name",
            "start",
            F.explode(F.sequence("start", "line_no")).alias("line_no"),
        )
    )


def _has(flags: Column, flag: int) -> Column:
    return flags.bitwiseAND(flag) != 0


def _affects_quote_state(mark: Column, place: Column) -> Column:
    """Return false for repeats in a run of ``_BREAKS``-only markers, which most lines with quotes produce."""
    return (mark["kind"] != _BREAKS) | ~F.get("marks", place - 1)["kind"].eqNullSafe(
        _BREAKS
    )


def _strip_carriage_return(line: ColumnOrName) -> Column:
    """Remove the trailing carriage return left by a CRLF line ending."""
    return F.when(
        F.endswith(line, F.lit("\r")), F.left(line, F.length(line) - 1)
    ).otherwise(as_column(line))


def _relative_file_path(root: str) -> Column:
    # The path is URI-encoded, so "+" is literal. Escape it to stop url_decode from turning it into a space.
    path = F.url_decode(F.replace("path", F.lit("+"), F.lit("%2B")))
    return F.substr(
        F.regexp_replace(path, r"\A[^:/]+:(//[^/]*)?", ""),
        F.lit(len(root.rstrip("/")) + 2),
    )
