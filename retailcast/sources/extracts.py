"""Raw delimited order extracts, one row per text line.

Each extract file starts with a header line (line 0) whose names match the
target columns without regard to case. A file is pipe-delimited when its
header holds a ``|``, else comma-delimited; comma files double-quote fields
that hold commas or quotes and double the inner quotes.

Parsing is done with Spark's own string functions, so it runs in the
executors' generated code: a comma line is split by a regular expression
whose every match starts at a separator (the line is prefixed with one),
so empty fields and a trailing empty field are all counted exactly.
Headers are one row per file; they are joined to the data lines by file
name, broadcast when the number of files is below a checked bound, so a
file holding most of the lines never lands in a single task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailcast.functions.columns import blank_to_zero, parse_iso_date
from retailcast.operators.joins import join_small

#: Target columns of an extract, as named (without regard to case) in headers.
EXTRACT_COLUMNS = (
    "ilink", "order_key", "order_date", "department_name", "is_emailable_ind", "shipped_sold_amt",
    "shipped_cost_amt", "shipped_qty", "pay_type_cd", "master_channel", "class_name", "comment_txt",
)

#: Most header rows broadcast to the line join; above it a shuffle join is used.
MAX_BROADCAST_FILES = 100_000

#: One comma-delimited field after its separator: quoted, or whatever stands before the next comma.
#: The quoted part takes doubled quotes possessively, so long fields need no recursion.
_CSV_FIELD = r',("[^"]*+(?:""[^"]*+)*+"(?=,|\z)|[^,]*)'


def split_fields(line: Column, pipe: Column) -> Column:
    """The fields of a line as an array of raw strings (quotes kept)."""
    return F.when(pipe, F.split(line, r"\|", -1)).otherwise(
        F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_CSV_FIELD), 1)
    )


def unquote(field: Column, pipe: Column) -> Column:
    """Removes surrounding double quotes and un-doubles inner ones; fields of
    pipe-delimited files are not quoted and stay as they are."""
    quoted = ~pipe & field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.substring(field, 2, F.greatest(F.length(field) - 2, F.lit(0)))
    return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def classify_lines(feed: DataFrame) -> DataFrame:
    """Every data line of every file with its parse outcome.

    Columns: ``file_name, line_no, raw_line, status`` (``'kept'`` or
    ``'rejected'``), ``reason`` (``'field_count'``, ``'blank_customer'``,
    ``'no_header'`` or NULL), ``n_fields``, ``expected``, then the typed
    target columns (NULL on rejected lines).
    """
    lines = feed.dropDuplicates(["file_name", "line_no"])
    header_names = lines.filter(F.col("line_no") == 0).select(
        "file_name",
        F.col("raw_line").contains("|").alias("pipe"),
        F.transform(
            split_fields(F.col("raw_line"), F.col("raw_line").contains("|")),
            lambda x: F.lower(F.trim(unquote(x, F.col("raw_line").contains("|")))),
        ).alias("names"),
    )
    data = lines.filter(F.col("line_no") > 0)
    joined = join_small(data, header_names, ["file_name"], "left", MAX_BROADCAST_FILES)
    fields = split_fields(F.col("raw_line"), F.col("pipe"))
    with_fields = joined.select(
        "file_name", "line_no", "raw_line", "pipe", "names", fields.alias("fields")
    )

    def field(name: str) -> Column:
        idx = F.array_position(F.col("names"), name).cast("int")
        return F.when(idx > 0, unquote(F.try_element_at(F.col("fields"), idx), F.col("pipe")))

    n_fields = F.size("fields").cast("int")
    expected = F.size("names").cast("int")
    ilink = field("ilink")
    reason = (
        F.when(F.col("names").isNull(), F.lit("no_header"))
        .when(n_fields != expected, F.lit("field_count"))
        .when(F.coalesce(ilink, F.lit("")) == "", F.lit("blank_customer"))
    )
    typed = {
        "ilink": ilink,
        "order_key": F.trim(field("order_key")).try_cast("bigint"),
        "order_date": parse_iso_date(field("order_date")),
        "department_name": field("department_name"),
        "is_emailable_ind": field("is_emailable_ind"),
        "shipped_sold_amt": blank_to_zero(field("shipped_sold_amt"), "decimal(18,2)"),
        "shipped_cost_amt": blank_to_zero(field("shipped_cost_amt"), "decimal(18,2)"),
        "shipped_qty": blank_to_zero(field("shipped_qty"), "bigint"),
        "pay_type_cd": field("pay_type_cd"),
        "master_channel": field("master_channel"),
        "class_name": field("class_name"),
        "comment_txt": field("comment_txt"),
    }
    staged = with_fields.select(
        "file_name",
        "line_no",
        "raw_line",
        reason.alias("reason"),
        F.when(F.col("names").isNotNull(), n_fields).alias("n_fields"),
        expected.alias("expected"),
        *[F.when(reason.isNull(), c).alias(name) for name, c in typed.items()],
    )
    return staged.select(
        "file_name",
        "line_no",
        "raw_line",
        F.when(F.col("reason").isNull(), F.lit("kept")).otherwise(F.lit("rejected")).alias("status"),
        "reason",
        "n_fields",
        "expected",
        *EXTRACT_COLUMNS,
    )


def kept_lines(classified: DataFrame) -> DataFrame:
    """Typed well-formed lines: file, position and the target columns."""
    return classified.filter(F.col("status") == "kept").select("file_name", "line_no", *EXTRACT_COLUMNS)


def rejected_lines(classified: DataFrame) -> DataFrame:
    """Lines that cannot be loaded, with the reason and field counts."""
    return classified.filter(F.col("status") == "rejected").select(
        "file_name", "line_no", "reason", "n_fields", "expected", "raw_line"
    )


@dataclass(frozen=True)
class ExtractRun:
    """Where one parse run wrote its outputs."""

    lines_path: str
    quarantine_path: str


def write_extract_run(classified: DataFrame, root: str) -> ExtractRun:
    """Writes the classified lines once, partitioned by status; the typed
    line table and the quarantine table are that table's two partitions."""
    classified.write.partitionBy("status").mode("errorifexists").parquet(f"{root}/extract")
    return ExtractRun(f"{root}/extract/status=kept", f"{root}/extract/status=rejected")


def extract_report(classified: DataFrame) -> DataFrame:
    """Kept and rejected line counts, with rejections per reason."""
    return classified.groupBy("status", "reason").agg(F.count(F.lit(1)).alias("n_lines"))
