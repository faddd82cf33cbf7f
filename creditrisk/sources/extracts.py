"""Raw CSV extract files stored one physical line per row: (file_name, line_no, line).

A quoted field may hold line breaks, so a record can span lines. Where records start is
decided by quote parity: a line starts a record when the lines before it in the same file
hold an even number of quote characters. That parity is a running sum per file, computed
with bucketed prefix sums (per-bucket totals, then a window inside each bucket of line
numbers), so one large file is spread over many tasks. Lines are then grouped per record,
joined, and parsed by Spark's own CSV parser (``from_csv``) under an explicit schema.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creditrisk.sources.tables import read_table

# Extract columns in file order with their types; ``id`` is the loan key.
EXTRACT_SCHEMA = (
    ("id", "bigint"),
    ("loan_amnt", "double"),
    ("funded_amnt", "double"),
    ("term", "string"),
    ("int_rate", "double"),
    ("installment", "double"),
    ("grade", "string"),
    ("sub_grade", "string"),
    ("emp_title", "string"),
    ("emp_length", "string"),
    ("home_ownership", "string"),
    ("annual_inc", "double"),
    ("verification_status", "string"),
    ("issue_d", "string"),
    ("loan_status", "string"),
    ("purpose", "string"),
    ("title", "string"),
    ("zip_code", "string"),
    ("addr_state", "string"),
    ("dti", "double"),
    ("delinq_2yrs", "bigint"),
    ("open_acc", "bigint"),
    ("pub_rec", "bigint"),
    ("revol_bal", "double"),
    ("revol_util", "double"),
    ("total_acc", "bigint"),
    ("initial_list_status", "string"),
    ("application_type", "string"),
    ("desc", "string"),
)
# Field texts read as missing.
NULL_TOKENS = ("", "NA", "N/A", "n/a", "NaN", "null")
LINE_BUCKET = 4096
CSV_OPTIONS = {"quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "mode": "PERMISSIVE"}
# Quoted text. A doubled quote inside a field ends one match and begins the next, and the
# matcher keeps no state per character, so fields can be of any length.
QUOTED_FIELD = '"[^"]*("|$)'


def _running_sum_per_file(lines: DataFrame, value: str, out: str) -> DataFrame:
    """``out`` = sum of ``value`` over the earlier lines of the same file."""
    bucketed = lines.withColumn("_b", (F.col("line_no") / LINE_BUCKET).cast("long"))
    totals = bucketed.groupBy("file_name", "_b").agg(F.sum(value).alias("_t"))
    # One row per (file, bucket of lines): small next to the lines themselves.
    offsets = totals.withColumn(
        "_o", F.coalesce(F.sum("_t").over(Window.partitionBy("file_name").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ).drop("_t")
    inner = Window.partitionBy("file_name", "_b").orderBy("line_no").rowsBetween(Window.unboundedPreceding, -1)
    return (
        bucketed.withColumn("_i", F.coalesce(F.sum(value).over(inner), F.lit(0)))
        .join(offsets, ["file_name", "_b"], "inner")
        .withColumn(out, F.col("_o") + F.col("_i"))
        .drop("_b", "_o", "_i")
    )


def records(lines: DataFrame, numbered: bool = True) -> DataFrame:
    """(file_name, record_no, first_line, n_fields, text): records in file order, record_no from 1.

    Header records (starting at line 1) get record_no 0; blank records are left out. Without
    ``numbered`` the data-record count is skipped and record_no is only an increasing key. Of a
    record with another number of fields than the schema, ``text`` is the first line.
    """
    quotes = lines.select("file_name", "line_no", "line", (F.length("line") - F.length(F.replace("line", F.lit('"'), F.lit("")))).alias("_q"))
    parity = _running_sum_per_file(quotes, "_q", "_before")
    starts = parity.withColumn("_start", (F.col("_before") % 2 == 0).cast("long"))
    by_record = _running_sum_per_file(starts, "_start", "_rec").withColumn("_rec", F.col("_rec") + F.col("_start"))
    # Sizes are added up before any text is gathered: after an unmatched quote a record can hold
    # the rest of its file, so only lines of records with the right number of fields meet.
    from_start = F.when(F.col("_start") == 1, F.col("line")).otherwise(F.concat(F.lit('"'), F.col("line")))
    sized = (
        by_record.groupBy("file_name", "_rec")
        .agg(F.min("line_no").alias("first_line"), F.max("line_no").alias("_last"), _fields(F.sum(comma_count(from_start)) + 1, F.sum("_q")).alias("n_fields"), F.min_by("line", "line_no").alias("text"))
    )
    spread = (F.col("_last") > F.col("first_line")) & (F.col("n_fields") == len(EXTRACT_SCHEMA))
    parts = F.sort_array(F.collect_list(F.struct("line_no", "line")))
    joined = (
        by_record.join(sized.where(spread), ["file_name", "_rec"], "left_semi")
        .groupBy("file_name", "_rec")
        .agg(F.array_join(F.transform(parts, lambda p: p["line"]), "\n").alias("_joined"))
    )
    grouped = sized.join(joined, ["file_name", "_rec"], "left").withColumn("text", F.coalesce("_joined", "text")).drop("_joined", "_last")
    body = grouped.where((F.col("first_line") > 1) & ((F.col("text") != "") | (F.col("n_fields") != 1)))
    header = grouped.where(F.col("first_line") == 1).select("file_name", F.lit(0).cast("long").alias("record_no"), "first_line", "n_fields", "text")
    if not numbered:
        return header.unionByName(body.select("file_name", F.col("_rec").cast("long").alias("record_no"), "first_line", "n_fields", "text"))
    # Data records are numbered with the same bucketed running count.
    counted = _running_sum_per_file(body.withColumn("line_no", F.col("_rec")).withColumn("_one", F.lit(1)), "_one", "_before_n")
    body_out = counted.select("file_name", (F.col("_before_n") + 1).alias("record_no"), "first_line", "n_fields", "text")
    return header.unionByName(body_out)


def _fields(fields: Column, quotes: Column) -> Column:
    """Number of fields of a record, 0 if its last one is never closed."""
    return F.when(quotes % 2 == 0, fields).otherwise(F.lit(0))


def comma_count(text: Column) -> Column:
    """Number of commas outside quoted fields; a field that isn't closed lasts to the end."""
    unquoted = F.regexp_replace(text, QUOTED_FIELD, "")
    return F.length(unquoted) - F.length(F.replace(unquoted, F.lit(","), F.lit("")))


def _typed(raw: Column, data_type: str) -> tuple[Column, Column]:
    """(typed value, parse failure flag) of one field."""
    value = F.when(raw.isin(*NULL_TOKENS), F.lit(None).cast("string")).otherwise(raw)
    if data_type == "string":
        return value, F.lit(False)
    text = F.regexp_replace(value, "%$", "") if data_type == "double" else value
    typed = text.try_cast(data_type)
    return typed, value.isNotNull() & typed.isNull()


def typed_fields(records: DataFrame, schema: Sequence[tuple[str, str]]) -> tuple[DataFrame, dict[str, Column], Column]:
    """``records`` with the fields of their ``text``, each typed field by name, and why a record is
    malformed (null if it isn't).

    The parser only sees records with as many fields as the schema, however wide others are. A
    generator splits them, since an expression would be parsed anew for each field that is read.
    """
    counted = records.withColumn("_count", comma_count(F.col("text")) + 1)
    raw = F.when(F.col("_count") == len(schema), F.from_csv("text", ", ".join(f"_f{i} string" for i in range(len(schema))), CSV_OPTIONS))
    split = counted.select("*", F.inline(F.array(raw)))
    typed = {name: _typed(F.col(f"_f{i}"), data_type) for i, (name, data_type) in enumerate(schema)}
    unparsable = F.exists(F.array(*[failed for _, failed in typed.values()]), lambda failed: failed)
    reason = F.when(F.col("_count") != len(schema), F.concat(F.lit("field_count:"), F.col("_count").cast("string"))).when(unparsable, F.lit("unparsable_number"))
    return split, {name: value for name, (value, _) in typed.items()}, reason


def parse(lines: DataFrame, numbered: bool = True) -> tuple[DataFrame, DataFrame]:
    """Typed loans and quarantined records from extract lines.

    A record with a field count other than the schema's, or a number that does not parse,
    goes to quarantine with its file, first line number and reason; of one with another field
    count only the first line is kept.
    """
    recs = records(lines, numbered).where(F.col("record_no") > 0)
    recs, fields, reason = typed_fields(recs, EXTRACT_SCHEMA)
    counted = F.when(F.col("n_fields") == 0, F.lit("unmatched_quote")).otherwise(F.concat(F.lit("field_count:"), F.col("n_fields").cast("string")))
    reason = F.when(F.col("n_fields") != len(EXTRACT_SCHEMA), counted).otherwise(reason)
    typed = [value.alias("loan_id" if name == "id" else name) for name, value in fields.items()]
    parsed = recs.select("file_name", "record_no", "first_line", "text", reason.alias("_reason"), *typed)
    loans = parsed.where(F.col("_reason").isNull()).drop("text", "_reason")
    quarantine = parsed.where(F.col("_reason").isNotNull()).select("file_name", F.col("first_line").alias("line_no"), "record_no", F.col("_reason").alias("reason"), "text")
    return loans, quarantine


def extract_lines(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_table(spark, table_dir, "loan_extract_lines").select("file_name", "line_no", "line")
