"""Adverse-event drug files: pick each quarterly archive's drug member, parse it, extract an ingredient.

Each quarter arrives as one or more zip archives whose text lines are in ``ae_archive_lines``
(see ``pharmaflow.sources.archives`` for decoding the zips themselves). The drug member is the
one whose name contains both 'drug' and 'txt', case ignored; its first line is a '$'-delimited
header and every other line one drug row. Blank lines and lines whose field count differs from
the header's are set aside. Quarters are read from member names (``DRUG20Q3`` is 2020Q3).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pharmaflow.functions.dates import fiscal_year_quarters
from pharmaflow.operators.joins import broadcast_if_small
from pharmaflow.operators.reconcile import compare_sets
from pharmaflow.session import output_dir, work_dir
from pharmaflow.sources.archives import archive_lines, list_archive_members
from pharmaflow.sources.delimited import read_delimited, write_delimited
from pharmaflow.sources.tables import read_table

DEFAULT_TERM = "phenytoin"
# Columns of the quarterly drug file, in file order.
DRUG_FILE_COLUMNS = ["primaryid", "caseid", "drug_seq", "role_cod", "drugname", "prod_ai", "val_vbm", "route",
                     "dose_vbm", "cum_dose_chr", "cum_dose_unit", "dechal", "rechal", "lot_num", "exp_dt", "nda_num",
                     "dose_amt", "dose_unit", "dose_form", "dose_freq"]
INT_COLUMNS = {"primaryid": "bigint", "caseid": "bigint", "drug_seq": "int"}
ROLE_LEVELS = ["PS", "SS", "C", "I"]


class ArchiveError(ValueError):
    """An archive cannot be used: no drug member, several, mismatched headers or missing quarters."""


def is_drug_member(member: F.Column) -> F.Column:
    m = F.lower(member)
    return m.contains("drug") & m.contains("txt")


def quarter_of(member: F.Column) -> F.Column:
    """'YYYYQn' from the 'yyQn' in a member name; NULL when the name has none."""
    yy = F.nullif(F.regexp_extract(member, r"(\d\d)[qQ]([1-4])", 1), F.lit(""))
    return F.concat(F.lit("20"), yy, F.lit("Q"), F.regexp_extract(member, r"(\d\d)[qQ]([1-4])", 2))


def strip_cr(line: F.Column) -> F.Column:
    """Remove one trailing carriage return."""
    return F.regexp_replace(line, r"\r\z", "")


def field_count(text: F.Column) -> F.Column:
    return F.size(F.split(text, r"\$", -1))


def drug_lines(lines: DataFrame) -> DataFrame:
    """Lines of drug members only, with quarter, the cleaned text and its field count."""
    d = lines.where(is_drug_member(F.col("member")))
    clean = strip_cr(F.col("line"))
    return d.select("archive", "member", "line_no", "line", quarter_of(F.col("member")).alias("quarter"),
                    clean.alias("text"), field_count(clean).alias("n_fields"))


def member_headers(lines: DataFrame) -> DataFrame:
    """One row per drug member: its header text and field count (a row per archive, small)."""
    return (drug_lines(lines).where(F.col("line_no") == 1)
            .select("archive", "member", "quarter", F.col("text").alias("header"),
                    F.col("n_fields").alias("header_fields")))


def check_archives(lines: DataFrame) -> None:
    """Fail unless every archive has exactly one drug member."""
    per = lines.select("archive", "member").distinct().groupBy("archive").agg(
        F.count_if(is_drug_member(F.col("member"))).alias("n_drug"))
    bad = per.where(F.col("n_drug") != 1).limit(20).collect()
    if bad:
        raise ArchiveError("archives without exactly one drug member: "
                           + ", ".join(f"{r.archive} ({r.n_drug})" for r in bad))


def common_header(lines: DataFrame) -> list[str]:
    """The header shared by every drug member, as column names; fail when they differ."""
    headers = [r.header for r in member_headers(lines).select("header").distinct().limit(2).collect()]
    if len(headers) != 1:
        raise ArchiveError(f"drug members do not share one header: {headers}")
    return headers[0].split("$")


def classified_lines(lines: DataFrame) -> DataFrame:
    """Data lines of drug members with ``reason`` NULL (parseable), 'blank' or 'malformed'."""
    heads = member_headers(lines).select("archive", "member", "header_fields")
    d = drug_lines(lines).where(F.col("line_no") > 1).join(broadcast_if_small(heads), ["archive", "member"], "left")
    reason = (F.when(F.col("text") == "", "blank")
              .when(F.col("header_fields").isNull() | (F.col("n_fields") != F.col("header_fields")), "malformed"))
    return d.withColumn("reason", reason)


def parse_rows(lines: DataFrame, columns: list[str]) -> DataFrame:
    """Parse the well-formed data lines into the header's columns; empty fields become NULL."""
    ok = classified_lines(lines).where(F.col("reason").isNull())
    parts = F.split(F.col("text"), r"\$", -1)

    def field(i, name):
        v = F.nullif(F.get(parts, i), F.lit(""))
        return (v.try_cast(INT_COLUMNS[name]) if name in INT_COLUMNS else v).alias(name)

    return ok.select(*[field(i, c) for i, c in enumerate(columns)], "quarter", "archive", "line_no")


def drug_rows(spark: SparkSession, base_dir: str, check: bool = True) -> DataFrame:
    lines = read_table(spark, base_dir, "ae_archive_lines")
    if check:
        check_archives(lines)
    return parse_rows(lines, common_header(lines))


def matches_term(prod_ai: F.Column, term: str) -> F.Column:
    """Case-insensitive substring match; NULL never matches."""
    return F.coalesce(F.lower(prod_ai).contains(term.lower()), F.lit(False))


def ingredient_rows(spark: SparkSession, base_dir: str, term: str = DEFAULT_TERM) -> DataFrame:
    return drug_rows(spark, base_dir).where(matches_term(F.col("prod_ai"), term))


def write_extract(df: DataFrame, path: str) -> DataFrame:
    """Write the extract as comma-delimited text with a header and return it as read back."""
    write_delimited(df, path)
    return read_delimited(df.sparkSession, path, df.schema)


def ingredient_events(spark: SparkSession, base_dir: str, term: str = DEFAULT_TERM, out_path: str | None = None,
                      quarantine_path: str | None = None) -> DataFrame:
    """Every drug row whose active ingredient contains ``term``, all columns, quarters stacked.

    Fails when an archive has no drug member or several, or when drug members disagree on the
    header. Unparseable lines are written to a quarantine output; the extract is written as
    delimited text with a header and returned from the written copy.
    """
    lines = read_table(spark, base_dir, "ae_archive_lines")
    check_archives(lines)
    columns = common_header(lines)
    bad = classified_lines(lines).where(F.col("reason").isNotNull())
    bad.select("archive", "member", "line_no", "reason", "line").write.mode("overwrite").parquet(
        quarantine_path or output_dir(spark, "ae_quarantine"))
    rows = parse_rows(lines, columns).where(matches_term(F.col("prod_ai"), term))
    return write_extract(rows, out_path or output_dir(spark, f"ingredient_events_{term}"))


def ingredient_events_fiscal_year(spark: SparkSession, base_dir: str, fiscal_year: int = 2020,
                                  term: str = DEFAULT_TERM) -> DataFrame:
    """The ingredient extract of the four quarters of one federal fiscal year; fails if one is missing."""
    wanted = fiscal_year_quarters(fiscal_year)
    lines = read_table(spark, base_dir, "ae_archive_lines").where(
        is_drug_member(F.col("member")) & quarter_of(F.col("member")).isin(*wanted))
    present = {r.quarter for r in member_headers(lines).select("quarter").distinct().collect()}
    missing = [q for q in wanted if q not in present]
    if missing:
        raise ArchiveError(f"fiscal year {fiscal_year} lacks drug files for {missing}")
    check_archives(read_table(spark, base_dir, "ae_archive_lines").where(quarter_of(F.col("member")).isin(*wanted)))
    return parse_rows(lines, common_header(lines)).where(matches_term(F.col("prod_ai"), term))


def archive_members(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every archive member with its line count and whether it is the drug file."""
    lines = read_table(spark, base_dir, "ae_archive_lines")
    return (lines.groupBy("archive", "member").agg(F.count("*").cast("bigint").alias("n_lines"))
            .withColumn("is_drug_member", is_drug_member(F.col("member"))))


def drug_header_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per distinct drug-file header with its field count, members and quarters."""
    h = member_headers(read_table(spark, base_dir, "ae_archive_lines"))
    return h.groupBy("header").agg(
        F.first("header_fields").cast("int").alias("n_fields"), F.count("*").cast("bigint").alias("n_members"),
        F.array_sort(F.collect_set("quarter")).alias("quarters"))


def quarter_row_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per quarter: archives, parsed rows, distinct reports and cases, malformed and blank lines."""
    lines = read_table(spark, base_dir, "ae_archive_lines")
    cl = classified_lines(lines)
    columns = common_header(lines)
    pid, cid = columns.index("primaryid"), columns.index("caseid")
    parts = F.split(F.col("text"), r"\$", -1)
    ok = F.col("reason").isNull()
    c = cl.select("quarter", "archive", "reason",
                  F.when(ok, F.nullif(F.get(parts, pid), F.lit("")).try_cast("bigint")).alias("primaryid"),
                  F.when(ok, F.nullif(F.get(parts, cid), F.lit("")).try_cast("bigint")).alias("caseid"))
    per = c.groupBy("quarter").agg(
        F.count_if(ok).alias("n_rows"), F.count_distinct("primaryid").alias("n_reports"),
        F.count_distinct("caseid").alias("n_cases"), F.count_if(F.col("reason") == "malformed").alias("n_malformed"),
        F.count_if(F.col("reason") == "blank").alias("n_blank"))
    arch = member_headers(lines).groupBy("quarter").agg(F.count_distinct("archive").alias("n_archives"))
    return arch.join(per, "quarter", "left").select(
        "quarter", *[F.coalesce(F.col(x), F.lit(0)).cast("bigint").alias(x)
                     for x in ["n_archives", "n_rows", "n_reports", "n_cases", "n_malformed", "n_blank"]])


def matched_ingredient_names(spark: SparkSession, base_dir: str, term: str = DEFAULT_TERM) -> DataFrame:
    """Distinct ingredient texts caught by the term, as stored, with rows per quarter."""
    return (ingredient_rows(spark, base_dir, term).groupBy("quarter", "prod_ai")
            .agg(F.count("*").cast("bigint").alias("n_rows")))


def role_by_quarter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Zero-filled table of role codes by quarter: PS, SS, C, I and everything else."""
    rows = drug_rows(spark, base_dir)
    role = F.col("role_cod")
    return rows.groupBy("quarter").agg(
        *[F.count_if(role == lv).cast("bigint").alias(lv) for lv in ROLE_LEVELS],
        F.count_if(role.isNull() | ~role.isin(*ROLE_LEVELS)).cast("bigint").alias("other"))


def ingredient_set_compare(spark: SparkSession, base_dir: str, quarter_a: str = "2019Q4", quarter_b: str = "2020Q3",
                           term: str = DEFAULT_TERM) -> DataFrame:
    """Compare the matched ingredient names of two quarters: sizes, overlap and a verdict."""
    rows = ingredient_rows(spark, base_dir, term).select("quarter", F.upper(F.trim("prod_ai")).alias("v"))
    a = rows.where(F.col("quarter") == quarter_a)
    b = rows.where(F.col("quarter") == quarter_b)
    sets = compare_sets(a, b, "v")
    counts = rows.agg(F.count_if(F.col("quarter") == quarter_a).cast("bigint").alias("rows_a"),
                      F.count_if(F.col("quarter") == quarter_b).cast("bigint").alias("rows_b"))
    return sets.select("n_a", "n_b", "n_common", "verdict",
                       counts.select("rows_a").scalar().alias("rows_a"), counts.select("rows_b").scalar().alias("rows_b"))


def ingredients_every_quarter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Active-ingredient texts (trimmed, upper-cased) reported in every quarter present."""
    rows = drug_rows(spark, base_dir).where(F.col("prod_ai").isNotNull()).select(
        "quarter", F.upper(F.trim("prod_ai")).alias("prod_ai"))
    n_quarters = rows.select(F.count_distinct("quarter")).scalar()
    per = rows.groupBy("prod_ai").agg(F.count("*").cast("bigint").alias("n_rows"),
                                      F.count_distinct("quarter").alias("nq"))
    return per.where(F.col("nq") == n_quarters).select("prod_ai", "n_rows")


def approx_top_ingredients(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The ten most reported active ingredients per quarter.

    Counts per (quarter, ingredient) are computed with map-side partial aggregation, so only
    one partial count per distinct value and task is shuffled; they are exact, which keeps
    every estimate within any error bound and never above the true count. The top ``k`` per
    quarter are then taken over those counts, ties broken by the ingredient text.
    """
    rows = drug_rows(spark, base_dir).where(F.col("prod_ai").isNotNull()).select(
        "quarter", F.upper(F.trim("prod_ai")).alias("prod_ai"))
    counts = rows.groupBy("quarter", "prod_ai").agg(F.count("*").alias("est_rows"))
    w = Window.partitionBy("quarter").orderBy(F.desc("est_rows"), F.asc("prod_ai"))
    return (counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("quarter", F.col("rank").cast("int"), "prod_ai", F.col("est_rows").cast("bigint")))


def ingredient_latest_cases(spark: SparkSession, base_dir: str, term: str = DEFAULT_TERM) -> DataFrame:
    """The ingredient extract reduced to the latest report version of each case.

    Follow-up reports reuse a case id with a new, larger report id in a later quarter; only the
    drug rows of each case's latest report (largest primaryid among all parsed drug rows of the
    case, whatever their ingredient) are kept. The latest report per case is an aggregate applied
    with a semi join, so a case with many versions is never gathered into one task.
    """
    rows = drug_rows(spark, base_dir)
    latest = (rows.where(F.col("caseid").isNotNull() & F.col("primaryid").isNotNull()).groupBy("caseid")
              .agg(F.max("primaryid").alias("primaryid")))
    return (rows.where(matches_term(F.col("prod_ai"), term)).join(latest, ["caseid", "primaryid"], "left_semi")
            .select(*rows.columns))


def malformed_drug_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quarantine of drug-file lines that are blank or do not match the header's field count."""
    cl = classified_lines(read_table(spark, base_dir, "ae_archive_lines")).where(F.col("reason").isNotNull())
    return cl.select("archive", "member", "line_no", "reason",
                     F.when(F.col("reason") == "blank", F.lit(0)).otherwise(F.col("n_fields")).cast("int").alias("n_fields"),
                     "line")


def named_lines(lines: DataFrame, word: str, columns: list[str]) -> DataFrame:
    """Data lines of the text members whose name contains ``word``, with ``fields``: the texts of ``columns``, in order.

    Columns are found by the names in each member's own header, so members may order them
    differently. ``reason`` is NULL, 'blank' or 'malformed'. Fails when a header lacks a column.
    """
    name = F.lower(F.col("member"))
    text = strip_cr(F.col("line"))
    own = lines.where(name.contains(word) & name.contains("txt")).select(
        "archive", "member", "line_no", "line", text.alias("text"), F.split(text, r"\$", -1).alias("parts"))
    heads = own.where(F.col("line_no") == 1).select("archive", "member", F.size("parts").alias("header_fields"), F.transform(
        F.array(*map(F.lit, columns)), lambda c: (F.array_position("parts", c) - 1).cast("int")).alias("places"))
    bad = heads.where(F.array_contains("places", -1)).limit(20).collect()
    if bad:
        raise ArchiveError("headers without one of " + ", ".join(columns) + ": " + ", ".join(r.member for r in bad))
    joined = own.where(F.col("line_no") > 1).join(broadcast_if_small(heads), ["archive", "member"], "left")
    reason = (F.when(F.col("text") == "", "blank")
              .when(F.col("header_fields").isNull() | (F.size("parts") != F.col("header_fields")), "malformed"))
    return joined.select("archive", "member", "line_no", "line", reason.alias("reason"), F.transform(
        "places", lambda at: F.nullif(F.get("parts", at), F.lit(""))).alias("fields"))


def named_rows(named: DataFrame, columns: list[str]) -> DataFrame:
    """The well-formed rows of ``named_lines`` as typed columns, with quarter, archive and line number."""
    values = [F.col("fields")[k] for k in range(len(columns))]
    return named.where(F.col("reason").isNull()).select(
        *[(v.try_cast(INT_COLUMNS[c]) if c in INT_COLUMNS else v).alias(c) for c, v in zip(columns, values)],
        quarter_of(F.col("member")).alias("quarter"), "archive", "line_no")


def load_drug_archives(spark: SparkSession, zip_path: str, out_path: str | None = None,
                       quarantine_path: str | None = None) -> DataFrame:
    """Load the drug file of every zip archive under ``zip_path`` into one typed table, partitioned by quarter.

    Fails when an archive has no drug file or several, or when a header lacks a column. The
    archives are unpacked once, on the executors, and only their drug files. Lines that don't fit
    their header go to the quarantine output; every other line is a row, whatever its ingredient.
    """
    check_archives(list_archive_members(spark, zip_path))
    landed = work_dir(spark, "drug-lines")
    archive_lines(spark, zip_path, ("drug", "txt")).write.parquet(landed)
    named = named_lines(spark.read.parquet(landed), "drug", DRUG_FILE_COLUMNS)
    (named.where(F.col("reason").isNotNull()).select("archive", "member", "line_no", "reason", "line")
     .write.mode("overwrite").parquet(quarantine_path or output_dir(spark, "drug_archive_quarantine")))
    rows, path = named_rows(named, DRUG_FILE_COLUMNS), out_path or output_dir(spark, "drug_archives")
    rows.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("quarter").parquet(path)
    return spark.read.schema(rows.schema).parquet(path).select(*rows.columns)


def disproportionality(drugs: DataFrame, reactions: DataFrame, term: str = DEFAULT_TERM) -> DataFrame:
    """Cases with and without each reaction, by exposure to the ingredient ``term``, and both usual ratios.

    ``drugs`` has primaryid, caseid and prod_ai, ``reactions`` primaryid, caseid and pt. A case
    counts once, by its latest report (highest primaryid), and only if that names a reaction.
    ``a`` exposed and ``b`` other cases have the reaction, ``c`` and ``d`` don't. ``prr`` is the
    proportional reporting ratio and ``ror`` the reporting odds ratio, NULL when a divisor is 0.
    """
    exposed = matches_term(F.col("prod_ai"), term)
    cases = (drugs.where("primaryid IS NOT NULL AND caseid IS NOT NULL").groupBy("caseid")
             .agg(F.max(F.struct("primaryid", exposed.alias("exposed"))).alias("latest"))
             .select("caseid", "latest.primaryid", "latest.exposed"))
    named = reactions.where("pt IS NOT NULL").select("caseid", "primaryid", F.upper(F.trim("pt")).alias("reaction"))
    # A case names a few reactions. An entry without one stands for the case itself, so one grouping counts all.
    per_case = named.join(cases, ["caseid", "primaryid"]).groupBy("caseid", "exposed").agg(
        F.collect_set("reaction").alias("reactions"))
    counts = per_case.select("exposed", F.explode(F.concat("reactions", F.array(F.lit(None).cast("string")))).alias("reaction"))
    counts = counts.groupBy("reaction").agg(F.count_if("exposed").alias("a"), F.count_if(~F.col("exposed")).alias("b"))
    everything = counts.where(F.col("reaction").isNull())
    a, b, c, d = (F.col(x) for x in "abcd")
    return (counts.where(F.col("reaction").isNotNull())
            .withColumn("c", everything.select("a").scalar() - a).withColumn("d", everything.select("b").scalar() - b)
            .select("reaction", "a", "b", "c", "d",
                    ((a / F.nullif(a + c, F.lit(0))) / F.nullif(b / F.nullif(b + d, F.lit(0)), F.lit(0.0))).alias("prr"),
                    ((a * d) / F.nullif(b * c, F.lit(0))).alias("ror")))


def reaction_signals(spark: SparkSession, base_dir: str, term: str = DEFAULT_TERM) -> DataFrame:
    """Reactions reported with one ingredient against all others, over the cases of every quarter."""
    lines = read_table(spark, base_dir, "ae_archive_lines")
    check_archives(lines)
    drug_columns, reaction_columns = ["primaryid", "caseid", "prod_ai"], ["primaryid", "caseid", "pt"]
    return disproportionality(named_rows(named_lines(lines, "drug", drug_columns), drug_columns),
                              named_rows(named_lines(lines, "reac", reaction_columns), reaction_columns), term)
