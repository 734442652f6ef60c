"""Evidence retrieval: variable specs, candidate pools, cosine scores and top-k.

Pools are decided per filing and variable. A filing's chunks are kept in one
array per corpus row (``filing_chunk_array``), so the section scope, keyword
filter, scoring and top-k all run inside that row: retrieval over a whole
corpus is a map-only job with no shuffle, and one filing's result never
depends on another's.

The spec table is a small, fixed configuration (a handful of variables). It is
read once, checked for size, and inlined into the plan as a literal array, so
every corpus row is paired with every variable without a join.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from decimal import ROUND_HALF_UP, Decimal

import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F
from pyspark.sql.types import ArrayType, DoubleType, StringType

from ..config import DEFAULT_QUERY_TEMPLATE, HASH_BUCKETS, TOP_K
from ..functions.text import let
from ..functions.vectors import (
    cosine,
    dot,
    hashed_vector,
    norm2,
    runs_dot,
    runs_norm2,
    text_runs,
)
from ..session import run_folder, small_side

# Refuse spec tables larger than this; variables are configuration, not data.
MAX_VARIABLES = 10_000


def check_k(k: int) -> None:
    if k < 1:
        raise ValueError(f"k must be at least 1, got {k}")


def resolve_variables(specs: DataFrame, ground_truth: DataFrame) -> DataFrame:
    """Every variable named by a spec or a label, with its query, scope and keywords.

    A variable without a spec row gets the default query and no scope or
    keywords; ``known`` tells which is which.
    """
    names = specs.select("variable").union(ground_truth.select("variable")).distinct()
    joined = names.join(
        F.broadcast(specs.select("variable", "query", "sections", "keywords", "kind")), "variable", "left"
    )
    known = F.col("query").isNotNull() | F.col("kind").isNotNull()
    default_query = F.concat(
        F.lit(DEFAULT_QUERY_TEMPLATE.split("{variable}")[0]),
        F.col("variable"),
        F.lit(DEFAULT_QUERY_TEMPLATE.split("{variable}")[1]),
    )
    return joined.select(
        "variable",
        F.when(known, F.col("query")).otherwise(default_query).alias("query"),
        "sections",
        "keywords",
        "kind",
        known.alias("known"),
    )


@dataclass(frozen=True)
class Variable:
    variable: str
    query: str | None
    sections: tuple[str, ...] | None
    keywords: tuple[str, ...] | None
    query_vector: tuple[float, ...]


class VariableSet:
    """The spec variables of a job, with their stand-in query vectors.

    Query vectors are computed by Spark from the spec table (once per job), then
    the few rows are held as plan literals.
    """

    def __init__(self, variables: Sequence[Variable]):
        self.variables = tuple(variables)

    @classmethod
    def from_specs(cls, specs: DataFrame, buckets: int = HASH_BUCKETS) -> VariableSet:
        rows = (
            specs.select(
                "variable",
                "query",
                "sections",
                "keywords",
                hashed_vector(F.coalesce(F.col("query"), F.lit("")), buckets).alias("qvec"),
            )
            .limit(MAX_VARIABLES + 1)
            .collect()
        )
        if len(rows) > MAX_VARIABLES:
            raise ValueError(f"more than {MAX_VARIABLES} variable specs")
        rows.sort(key=lambda r: r["variable"])
        return cls(
            [
                Variable(
                    r["variable"],
                    r["query"],
                    None if r["sections"] is None else tuple(r["sections"]),
                    None if r["keywords"] is None else tuple(r["keywords"]),
                    tuple(float(x) for x in r["qvec"]),
                )
                for r in rows
            ]
        )

    def literal(self) -> Column:
        """The variables as ``array<struct<variable, query, sections, keywords, qvec, qnorm2>>``."""

        def str_array(values):
            if values is None:
                return F.lit(None).cast(ArrayType(StringType()))
            return F.array(*[F.lit(v) for v in values]).cast(ArrayType(StringType()))

        items = [
            F.struct(
                F.lit(v.variable).alias("variable"),
                F.lit(v.query).cast("string").alias("query"),
                str_array(v.sections).alias("sections"),
                str_array(v.keywords).alias("keywords"),
                F.array(*[F.lit(x) for x in v.query_vector]).cast(ArrayType(DoubleType())).alias("qvec"),
                F.lit(sum(x * x for x in v.query_vector)).cast("double").alias("qnorm2"),
            )
            for v in self.variables
        ]
        if not items:
            return F.array().cast(
                "array<struct<variable:string,query:string,sections:array<string>,keywords:array<string>,"
                "qvec:array<double>,qnorm2:double>>"
            )
        return F.array(*items)


# Variables that a filing's row holds at a time when they come from a table.
VARIABLE_BLOCK = 1000
# Filings whose own lists of variables are broadcast; each may take some kilobytes.
MAX_BROADCAST_LISTS = 10_000


def each_with_variables(filings: DataFrame, variables: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Every filing with the variables to look for in it, as an array of structs ``variables``.

    With ``keys``, a filing gets the rows of ``variables`` that share them. Without, it
    gets all of them, in one row for each block of ``VARIABLE_BLOCK``, so that the table
    can have any size. Filings without variables give no row.
    """
    rows = variables.select(*keys, F.struct(*[c for c in variables.columns if c not in keys]).alias("v"))
    if keys:
        own = rows.groupBy(*keys).agg(F.collect_list("v").alias("variables"))
        return filings.join(small_side(own, MAX_BROADCAST_LISTS), list(keys))
    block = F.floor(F.monotonically_increasing_id() / VARIABLE_BLOCK)
    blocks = rows.withColumn("block", block).groupBy("block").agg(F.collect_list("v").alias("variables")).select("variables")
    return filings.crossJoin(small_side(blocks))


def with_vectors(variables: DataFrame, buckets: int = HASH_BUCKETS) -> DataFrame:
    """Variables with the stand-in vector of their query and its squared norm, as ``variable_pools`` needs them."""
    vector = hashed_vector(F.coalesce(F.col("query"), F.lit("")), buckets)
    return variables.select(*(c for c in variables.columns if c != "kind"), vector.alias("qvec")).withColumn("qnorm2", norm2(F.col("qvec")))


def _in_scope(v: Column, c: Column) -> Column:
    sections = v["sections"]
    has_scope = sections.isNotNull() & (F.size(sections) > 0)
    return F.when(has_scope & F.coalesce(F.array_contains(sections, c["section"]), F.lit(False)), 1).otherwise(0)


def _has_keyword(v: Column, ltext: Column) -> Column:
    keywords = v["keywords"]
    any_kw = F.exists(F.coalesce(keywords, F.array().cast("array<string>")), lambda kw: F.contains(ltext, kw))
    return F.when(any_kw, 1).otherwise(0)


def variable_pools(
    chunk_arrays: DataFrame,
    variables: VariableSet | None,
    keys: Sequence[str] = ("source_pos",),
    keep_empty: bool = False,
) -> DataFrame:
    """Candidate pools of every filing and variable, decided inside each filing row.

    The variables are those of the set or, without one, those of the row's own array
    ``variables``, as ``each_with_variables`` adds it to rows of ``with_vectors``.

    Input: ``keys`` and ``chunks`` as ``filing_chunk_array`` gives them. Output,
    one row per filing and variable: ``variable``, ``scoped`` (the section scope
    held), ``tier`` (2 if scoped, plus 1 if the kept chunks have a keyword),
    ``scope_idx`` (positions of the section pool) and ``pool_idx`` (positions of
    the chunks kept after the keyword filter), plus ``chunks``, ``qvec`` and
    ``qnorm2`` for scoring.

    With flag = 2 * in_scope + has_keyword per chunk, the section fallback and
    then the keyword fallback keep exactly the chunks whose flag is the pool's
    maximum. Filings without chunks have no pools, or empty ones with ``keep_empty``.
    """
    spec_array = F.col("variables") if variables is None else variables.literal()
    own = ["variables"] if variables is None else []

    def per_variable(chunks: Column, ltexts: Column):
        def body(v: Column) -> Column:
            flags = F.transform(
                F.arrays_zip(chunks.alias("c"), ltexts.alias("t")),
                lambda z, i: F.struct(
                    i.alias("i"),
                    _in_scope(v, z["c"]).alias("s"),
                    _has_keyword(v, z["t"]).alias("k"),
                ),
            )

            def decide(fl: Column) -> Column:
                # Each shared value is bound once; a lambda body would otherwise
                # recompute it for every element it visits.
                with_scope = F.struct(fl.alias("fl"), F.array_max(F.transform(fl, lambda f: f["s"])).alias("scoped"))

                def after_scope(a: Column) -> Column:
                    scope_pool = F.filter(a["fl"], lambda f: f["s"] == a["scoped"])
                    return let(
                        F.struct(a["scoped"].alias("scoped"), scope_pool.alias("sp")),
                        lambda b: let(
                            F.struct(
                                b["scoped"].alias("scoped"),
                                b["sp"].alias("sp"),
                                F.array_max(F.transform(b["sp"], lambda f: f["k"])).alias("kw"),
                            ),
                            finish,
                        ),
                    )

                def finish(c: Column) -> Column:
                    pool = F.filter(c["sp"], lambda f: f["k"] == c["kw"])
                    return F.struct(
                        v["variable"].alias("variable"),
                        v["query"].alias("query"),
                        (c["scoped"] == 1).alias("scoped"),
                        (c["scoped"] * 2 + c["kw"]).alias("tier"),
                        F.transform(c["sp"], lambda f: f["i"]).alias("scope_idx"),
                        F.transform(pool, lambda f: f["i"]).alias("pool_idx"),
                        v["qvec"].alias("qvec"),
                        v["qnorm2"].alias("qnorm2"),
                    )

                return let(with_scope, after_scope)

            return let(flags, decide)

        return body

    lowered = F.transform(F.col("chunks"), lambda c: F.lower(c["text"]))
    bound = chunk_arrays.select(*keys, *own, "chunks", lowered.alias("_ltexts"))
    pools = F.transform(spec_array, per_variable(F.col("chunks"), F.col("_ltexts")))
    decided = bound.select(*keys, "chunks", "_ltexts", pools.alias("_pools"))
    pooled = F.array_distinct(F.flatten(F.transform("_pools", lambda p: p["pool_idx"])))
    vecs = let(pooled, lambda which: chunk_vector_parts(F.col("_ltexts"), which))
    # Outer forms, here and below, spare a test for empty arrays that would build them twice.
    every = decided.select(*keys, "chunks", "_pools", vecs.alias("vecs")).select(
        *keys, "chunks", "vecs", F.inline_outer("_pools")
    ).where(F.col("scope_idx").isNotNull())
    return every if keep_empty else every.where(F.size("scope_idx") > 0)


def chunk_vector_parts(lowered: Column, which: Column, buckets: int = HASH_BUCKETS) -> Column:
    """Bucket counts and squared norm of the stand-in vectors of a filing's lower-cased chunk texts.

    Only the chunks at the positions ``which`` get them, those that some pool holds; the others are null.
    """

    def parts(text: Column) -> Column:
        return let(text_runs(text, buckets), lambda r: F.struct(r.alias("runs"), runs_norm2(r).alias("norm2")))

    return F.transform(lowered, lambda text, i: F.when(F.array_contains(which, i), parts(text)))


def scored_pools(pools: DataFrame) -> DataFrame:
    """Add ``scored``: every pooled chunk with its cosine score to the variable's query.

    ``scored`` is ``array<struct<score, section_pos, chunk_idx, i>>``, so sorting it
    descending orders by score, then section position, then chunk index: on equal
    scores the later chunk wins. Chunk vectors (``vecs``) are hashed once per
    filing row and shared by all variables.
    """

    def score(i: Column) -> Column:
        c = F.element_at(F.col("chunks"), i + 1)
        vec = F.element_at(F.col("vecs"), i + 1)
        return F.struct(
            cosine(runs_dot(vec["runs"], F.col("qvec")), F.col("qnorm2"), vec["norm2"]).alias("score"),
            c["section_pos"].alias("section_pos"),
            c["chunk_idx"].alias("chunk_idx"),
            i.alias("i"),
        )

    return pools.withColumn("scored", F.transform(F.col("pool_idx"), score))


def ranked_pools(scored: DataFrame, k: int = TOP_K) -> DataFrame:
    """Add ``ranked``: the ``k`` best pooled chunks, best first (no score threshold)."""
    check_k(k)
    return scored.withColumn("ranked", F.slice(F.sort_array(F.col("scored"), asc=False), 1, k))


def retrieve(
    chunk_arrays: DataFrame,
    variables: VariableSet | None,
    k: int = TOP_K,
    keys: Sequence[str] = ("source_pos",),
) -> DataFrame:
    """Top ``k`` chunks of every filing and variable: one row per rank.

    Columns: ``keys``, variable, rank, chunk_id, section, score, text, plus
    section_pos and chunk_idx.
    """
    ranked = ranked_pools(scored_pools(variable_pools(chunk_arrays, variables, keys)), k)
    hits = F.transform(
        F.col("ranked"),
        lambda r, j: F.struct(
            (j + 1).alias("rank"),
            F.element_at(F.col("chunks"), r["i"] + 1).alias("c"),
            r["score"].alias("score"),
        ),
    )
    return ranked.select(*keys, "variable", F.inline_outer(hits)).select(
        *keys,
        "variable",
        "rank",
        F.col("c.chunk_id").alias("chunk_id"),
        F.col("c.section").alias("section"),
        "score",
        F.col("c.text").alias("text"),
        F.col("c.section_pos").alias("section_pos"),
        F.col("c.chunk_idx").alias("chunk_idx"),
    )


def pool_members(pools: DataFrame, which: str, keys: Sequence[str] = ("source_pos",)) -> DataFrame:
    """Explode ``scope_idx`` or ``pool_idx`` into one row per pooled chunk."""
    idx = F.col(which)
    members = F.transform(idx, lambda i: F.element_at(F.col("chunks"), i + 1))
    return pools.select(*keys, "variable", "scoped", "tier", F.explode_outer(members).alias("c")).select(
        *keys,
        "variable",
        F.col("c.chunk_id").alias("chunk_id"),
        F.col("c.section").alias("section"),
        F.col("c.section_pos").alias("section_pos"),
        F.col("c.chunk_idx").alias("chunk_idx"),
        "scoped",
        "tier",
    )


@F.pandas_udf(ArrayType(DoubleType()))
def _to_four_places(scores: pd.Series) -> pd.Series:
    """Each score rounded by its exact value; Spark's ``round`` goes by its shortest decimal."""
    place = Decimal("0.0001")
    return scores.map(lambda row: None if row is None else [float(Decimal(x).quantize(place, ROUND_HALF_UP)) for x in row])


def retrieval_stats(scored: DataFrame, k: int = TOP_K, keys: Sequence[str] = ("source_pos",)) -> DataFrame:
    """One row per pool: scope flag, tier, pool size and the ranked scores."""
    ranked = ranked_pools(scored, k)
    return ranked.select(
        *keys,
        "variable",
        "scoped",
        "tier",
        F.size("pool_idx").cast("long").alias("pool_size"),
        _to_four_places(F.transform(F.col("ranked"), lambda r: r["score"])).alias("top_scores"),
        F.element_at(F.col("ranked"), 1)["score"].alias("best_score"),
    )


def keyword_hits(chunks: DataFrame, specs: DataFrame) -> DataFrame:
    """Chunks and filings whose lower-cased text contains each spec keyword.

    Keywords are literal and not lower-cased, so one with a capital never
    matches. The (variable, keyword) list is small configuration inlined into
    the plan; chunks are scanned once and counts are combined map-side before
    one small shuffle.
    """
    rows = (
        specs.select(
            "variable",
            "sections",
            F.explode(F.array_distinct(F.coalesce("keywords", F.array().cast("array<string>")))).alias("keyword"),
        )
        .limit(MAX_VARIABLES + 1)
        .collect()
    )
    if len(rows) > MAX_VARIABLES:
        raise ValueError(f"more than {MAX_VARIABLES} keywords")
    schema = "variable string, keyword string, n_chunks bigint, n_in_scope bigint, n_filings bigint"
    if not rows:
        return chunks.sparkSession.createDataFrame([], schema)

    def scope_literal(sections):
        if not sections:
            return F.lit(None).cast("array<string>")
        return F.array(*[F.lit(x) for x in sections]).cast("array<string>")

    pairs = F.array(
        *[
            F.struct(
                F.lit(r["variable"]).alias("variable"),
                F.lit(r["keyword"]).alias("keyword"),
                scope_literal(r["sections"]).alias("sections"),
            )
            for r in rows
        ]
    )

    def found(lowered: Column) -> Column:
        return F.transform(
            F.filter(pairs, lambda p: F.contains(lowered, p["keyword"])),
            lambda p: F.struct(
                p["variable"].alias("variable"),
                p["keyword"].alias("keyword"),
                (p["sections"].isNull() | F.array_contains(p["sections"], F.col("section"))).alias("in_scope"),
            ),
        )

    # The text is lower-cased once per chunk, not once per keyword.
    hits = chunks.select("source_pos", F.explode(let(F.lower(F.col("text")), found)).alias("h"))
    counted = hits.groupBy(F.col("h.variable").alias("variable"), F.col("h.keyword").alias("keyword")).agg(
        F.count(F.lit(1)).alias("n_chunks"),
        F.count(F.when(F.col("h.in_scope"), 1)).alias("n_in_scope"),
        F.count_distinct("source_pos").alias("n_filings"),
    )
    listed = chunks.sparkSession.createDataFrame(
        [(r["variable"], r["keyword"]) for r in rows], "variable string, keyword string"
    )
    return listed.join(counted, ["variable", "keyword"], "left").select(
        "variable",
        "keyword",
        F.coalesce("n_chunks", F.lit(0)).cast("long").alias("n_chunks"),
        F.coalesce("n_in_scope", F.lit(0)).cast("long").alias("n_in_scope"),
        F.coalesce("n_filings", F.lit(0)).cast("long").alias("n_filings"),
    )


def retrieve_with_provider(
    chunk_arrays: DataFrame,
    specs: DataFrame | None,
    provider,
    work_path: str,
    k: int = TOP_K,
    keys: Sequence[str] = ("source_pos",),
    model: str = "default",
) -> DataFrame:
    """Top ``k`` chunks per filing and variable, scored with vectors from an embedding provider.

    The variables are those of ``specs`` or, without it, of each row's own ``variables``.
    Pools are decided in-row as in ``retrieve``. Texts of pooled chunks and queries go
    through the vector store of ``model`` under ``work_path``, so each is embedded once,
    whatever the filing and the run. Scores are exact cosines; the top k per pool keeps
    the same order as ``retrieve`` (score, then section position, then chunk index, all
    descending). Ranking moves digests and vectors only; texts follow for the k hits.
    """
    from .vector_store import store_vectors, text_digest

    check_k(k)
    spark, keys, filings = chunk_arrays.sparkSession, list(keys), chunk_arrays
    if specs is not None:
        chunk_arrays = each_with_variables(chunk_arrays, with_vectors(specs))
    pools = variable_pools(chunk_arrays, None, keys)
    members = F.transform("pool_idx", lambda i: F.element_at("chunks", i + 1).withField("digest", text_digest(F.element_at("chunks", i + 1)["text"])).dropFields("text"))
    folder = run_folder(spark, "ranking")
    pools.select(*keys, "variable", text_digest(F.col("query")).alias("asked"), F.explode_outer(members).alias("c")).write.parquet(folder)
    members = spark.read.parquet(folder)
    chunks = chunk_arrays.select(F.explode_outer("chunks").alias("c")).select("c.text", text_digest(F.col("c.text")).alias("digest"))
    pooled = chunks.join(small_side(members.select("c.digest").distinct()), "digest", "left_semi").select("text")
    queries = chunk_arrays.select(F.explode("variables").alias("v")).select(F.coalesce("v.query", F.lit("")).alias("text")).distinct()
    vectors = store_vectors(pooled.union(queries), provider, work_path, model).select("digest", "vector", norm2(F.col("vector")).alias("n2"))
    asked = vectors.select(F.col("digest").alias("asked"), F.col("vector").alias("q"), F.col("n2").alias("qn2"))
    scored = (
        members.withColumn("digest", F.col("c.digest")).join(vectors, "digest")
        .join(small_side(members.select("asked").distinct().join(asked, "asked")), "asked")
        .select(*keys, "variable", "c.*", cosine(dot(F.col("vector"), F.col("q")), F.col("n2"), F.col("qn2")).alias("score"))
    )
    order = Window.partitionBy(*keys, "variable").orderBy(F.desc("score"), F.desc("section_pos"), F.desc("chunk_idx"))
    hits = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    found = hits.groupBy(*keys).agg(F.collect_list(F.struct("variable", "rank", "chunk_id", "score")).alias("hits"))
    return filings.select(*keys, "chunks").join(small_side(found), keys).select(*keys, "chunks", F.inline("hits")).select(
        *keys, "variable", "rank", "score", F.filter("chunks", lambda c: c["chunk_id"] == F.col("chunk_id"))[0].alias("c"),
    ).select(*keys, "variable", "rank", "c.chunk_id", "c.section", "score", "c.text", "c.section_pos", "c.chunk_idx")
