"""Scoring of extracted values against hand labels.

Each label row is matched to the reply that counts for its company, year and
variable (compared exactly). A label matches when its key equals the key of at
least one extracted value (see ``functions.values``). Accuracy is recall over
label rows: extra extracted values cost nothing.

Labels and counted replies are joined on their key; the reply side holds one
row per key after a map-side combined aggregation, so a heavily re-run
company does not skew the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ..functions.values import key_columns, match_key
from .extraction import REPLY_KEY, counted_replies, parse_extractions

RESULT_COLUMNS = ["company", "year", "variable", "ground_truth", "extracted_values", "match"]


def normalize_values(labels: DataFrame) -> DataFrame:
    """Distinct non-null label values and their match keys (kind, key_num, key_text)."""
    values = labels.select("value").where(F.col("value").isNotNull()).distinct()
    return values.select("value", *key_columns(F.col("value"))[:3])


def with_value_keys(replies: DataFrame) -> DataFrame:
    """Add ``value_keys``: the match key of every extracted value, null for null values."""
    return replies.withColumn("value_keys", F.transform("values", lambda v: match_key(v)))


def _labels_with_replies(labels: DataFrame, counted: DataFrame) -> DataFrame:
    reply = with_value_keys(counted).select(*REPLY_KEY, "values", "value_keys")
    joined = labels.join(reply, REPLY_KEY, "left")
    gt_key = match_key(F.col("value"))
    hit = F.coalesce(F.array_contains(F.filter("value_keys", lambda k: k.isNotNull()), gt_key), F.lit(False))
    return joined.withColumn("match", F.when(gt_key.isNull(), F.lit(False)).otherwise(hit))


def match_values(labels: DataFrame, replies: DataFrame) -> DataFrame:
    """One row per label row: whether any counted extracted value has its key."""
    joined = _labels_with_replies(labels, counted_replies(replies))
    return joined.select(*REPLY_KEY, "value", "match")


def results_from_counted(labels: DataFrame, counted: DataFrame) -> DataFrame:
    """``build_results`` over labels and already chosen, parsed replies."""
    joined = _labels_with_replies(labels, counted)
    shown = F.coalesce(F.array_join("values", ", ", "None"), F.lit(""))
    return joined.select(
        *REPLY_KEY,
        F.col("value").alias("ground_truth"),
        shown.alias("extracted_values"),
        "match",
    )


def build_results(labels: DataFrame, replies: DataFrame) -> DataFrame:
    """The results table: one row per label, the counted reply's values and the match."""
    return results_from_counted(labels, counted_replies(replies))


def label_results(results: DataFrame) -> DataFrame:
    """PASS or FAIL for every result row."""
    status = F.when(F.col("match"), F.lit("PASS")).otherwise(F.lit("FAIL"))
    return results.select(
        "company", "year", "variable", status.alias("status"), "ground_truth", "extracted_values"
    )


def _pct(matched: str, total: str):
    return F.coalesce(F.try_divide(F.col(matched) * F.lit(100.0), F.col(total)), F.lit(0.0))


def accuracy_summary(results: DataFrame) -> DataFrame:
    """Matched and total label rows per filing and overall (company and year null).

    The overall row is a global aggregate of the per-filing rows, so it exists
    even when there are no results, and both reuse one shuffle.
    """
    per_filing = results.groupBy("company", "year").agg(
        F.count(F.when(F.col("match"), 1)).alias("matched"),
        F.count(F.lit(1)).alias("total"),
    )
    overall = per_filing.agg(
        F.coalesce(F.sum("matched"), F.lit(0)).cast("long").alias("matched"),
        F.coalesce(F.sum("total"), F.lit(0)).cast("long").alias("total"),
    ).select(F.lit(None).cast("string").alias("company"), F.lit(None).cast("int").alias("year"), "matched", "total")
    return per_filing.unionByName(overall).withColumn("accuracy_pct", _pct("matched", "total"))


def accuracy_by_variable(results: DataFrame) -> DataFrame:
    """Recall over labels per variable."""
    return results.groupBy("variable").agg(
        F.count(F.when(F.col("match"), 1)).alias("matched"),
        F.count(F.lit(1)).alias("total"),
    ).withColumn("accuracy_pct", _pct("matched", "total"))


def accuracy_by_model(labels: DataFrame, replies: DataFrame) -> DataFrame:
    """Recall per model and variable, each model judged by its own latest replies."""
    counted = with_value_keys(counted_replies(replies, per_model=True)).select(
        *REPLY_KEY, "model", "value_keys"
    )
    joined = labels.join(counted, REPLY_KEY)
    gt_key = match_key(F.col("value"))
    hit = F.coalesce(F.array_contains(F.filter("value_keys", lambda k: k.isNotNull()), gt_key), F.lit(False))
    matched = F.when(gt_key.isNull(), F.lit(False)).otherwise(hit)
    return joined.groupBy("model", "variable").agg(
        F.count(F.when(matched, 1)).alias("matched"),
        F.count(F.lit(1)).alias("total"),
    ).withColumn("accuracy_pct", _pct("matched", "total"))


def extracted_value_hit_rate(labels: DataFrame, replies: DataFrame) -> DataFrame:
    """Share of extracted values found among the labels of their filing and variable."""
    label_keys = labels.select(*REPLY_KEY, match_key(F.col("value")).alias("k"))
    labelled = label_keys.select(*REPLY_KEY).distinct()
    known = label_keys.where(F.col("k").isNotNull()).distinct().withColumn("in_labels", F.lit(True))
    counted = counted_replies(replies).join(labelled, REPLY_KEY, "left_semi")
    elements = counted.select(*REPLY_KEY, F.explode("values").alias("v")).select(
        *REPLY_KEY, match_key(F.col("v")).alias("k")
    ).where(F.col("k").isNotNull())
    flagged = elements.join(known, [*REPLY_KEY, "k"], "left")
    per_variable = flagged.groupBy("variable").agg(
        F.count(F.lit(1)).alias("n_values"),
        F.count(F.when(F.col("in_labels"), 1)).alias("n_in_labels"),
    )
    all_variables = counted.select("variable").distinct()
    out = all_variables.join(per_variable, "variable", "left").select(
        "variable",
        F.coalesce("n_values", F.lit(0)).cast("long").alias("n_values"),
        F.coalesce("n_in_labels", F.lit(0)).cast("long").alias("n_in_labels"),
    )
    return out.withColumn(
        "hit_rate", F.coalesce(F.try_divide(F.col("n_in_labels").cast("double"), F.col("n_values")), F.lit(0.0))
    )


def extracted_facts(replies: DataFrame) -> DataFrame:
    """Normalised facts per filing and variable from the counted reply.

    One row per distinct key; ``n`` counts its occurrences and ``raw_value`` is
    the first element, in list order, that gave it.
    """
    counted = counted_replies(replies)
    elements = counted.select(*REPLY_KEY, F.posexplode("values").alias("pos", "v"))
    keyed = elements.select(*REPLY_KEY, "pos", "v", *key_columns(F.col("v"))).where(F.col("match_key").isNotNull())
    return keyed.groupBy(*REPLY_KEY, "match_key").agg(
        F.first("key_num").alias("value_num"),
        F.first("key_text").alias("value_text"),
        F.count(F.lit(1)).alias("n"),
        F.min_by("v", "pos").alias("raw_value"),
    ).drop("match_key")


def fact_disagreement(replies: DataFrame) -> DataFrame:
    """Filings and variables whose successful replies gave different sets of value keys."""
    parsed = parse_extractions(replies, keep_flags=True).where(F.col("error").isNull())
    sets = parsed.select(
        *REPLY_KEY,
        "model",
        F.array_sort(F.array_distinct(F.filter(F.transform("values", lambda v: match_key(v)), lambda k: k.isNotNull()))).alias("s"),
    )
    grouped = sets.groupBy(*REPLY_KEY).agg(
        F.count(F.lit(1)).alias("n_replies"),
        F.count_distinct("s").alias("n_distinct_sets"),
        F.count_distinct("model").alias("n_models"),
    )
    return grouped.where((F.col("n_replies") >= 2) & (F.col("n_distinct_sets") > 1))


def segment_catalog(facts: DataFrame, variable: str = "Business Segment") -> DataFrame:
    """Segment names reported across filings, with how many filings and companies report each."""
    seg = facts.where((F.col("variable") == variable) & F.col("value_text").isNotNull())
    return seg.groupBy("value_text").agg(
        F.count_distinct("company", "year").alias("n_filings"),
        F.count_distinct("company").alias("n_companies"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
    )


def write_results(results: DataFrame, path: str) -> DataFrame:
    """Write results as a CSV folder with a header, replacing earlier output; read it back."""
    from ..schemas import RESULTS

    out = results.select(*RESULT_COLUMNS).withColumn(
        "match", F.when(F.col("match"), F.lit("True")).otherwise(F.lit("False"))
    )
    spaces = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}  # values keep theirs
    out.write.mode("overwrite").options(**spaces).option("header", True).option("escape", '"').option("emptyValue", "").csv(path)
    back = (
        results.sparkSession.read.options(**spaces).option("header", True)
        .option("escape", '"')
        .option("multiLine", True)
        .schema(
            "company string, year int, variable string, ground_truth string, extracted_values string, match string"
        )
        .csv(path)
    )
    return back.select(
        *RESULT_COLUMNS[:5], (F.lower(F.col("match")) == "true").alias("match")
    ).select([F.col(f.name).cast(f.dataType) for f in RESULTS.fields])


def segment_trends(facts: DataFrame, variable: str = "Business Segment") -> DataFrame:
    """Segment names each company reports over the years, from the counted replies.

    One row per company and lower-cased segment name: the years it appears in
    (ascending), the first and last of them, and how many years in between
    lack it (a segment dropped and later reported again).
    """
    seg = facts.where((F.col("variable") == variable) & F.col("value_text").isNotNull())
    per = seg.groupBy("company", "value_text").agg(F.array_sort(F.collect_set("year")).alias("years"))
    first, last = F.array_min("years"), F.array_max("years")
    return per.select(
        "company",
        "value_text",
        "years",
        first.alias("first_year"),
        last.alias("last_year"),
        (last - first + 1 - F.size("years")).cast("long").alias("missing_years"),
    )
