"""What holds for the candidate pool of any filing and variable, on random filings."""

from __future__ import annotations

from hypothesis import given, settings, strategies as st

from filingscan.config import TARGET_SECTIONS
from filingscan.operators import retrieval, text

VOCAB = ["alpha", "beta", "net", "income", "total", "revenues", "segment", "Risk", "gamma", "delta"]
KEYWORDS = ["net income", "total revenues", "segment", "Risk", "risk"]
SIZE, OVERLAP = 20, 5


section_text = st.one_of(
    st.none(),
    st.lists(st.sampled_from(VOCAB), min_size=0, max_size=90).map(" ".join),
)
filing = st.fixed_dictionaries({name: section_text for name in TARGET_SECTIONS})
spec = st.tuples(
    st.one_of(st.none(), st.lists(st.sampled_from(list(TARGET_SECTIONS) + ["section_9"]), max_size=3, unique=True)),
    st.one_of(st.none(), st.lists(st.sampled_from(KEYWORDS), max_size=3, unique=True)),
)


@settings(max_examples=25, deadline=None)
@given(st.lists(filing, min_size=1, max_size=4), st.lists(spec, min_size=1, max_size=3))
def test_pools_hold_what_qualifies_and_nothing_else(spark, filings, specs):
    rows = [(i, *[f[name] for name in TARGET_SECTIONS]) for i, f in enumerate(filings)]
    corpus = spark.createDataFrame(rows, "source_pos long, " + ", ".join(f"{n} string" for n in TARGET_SECTIONS))
    spec_rows = [(f"v{j}", "alpha beta", s, k, "numeric") for j, (s, k) in enumerate(specs)]
    spec_df = spark.createDataFrame(spec_rows, "variable string, query string, sections array<string>, keywords array<string>, kind string")
    arrays = text.filing_chunk_array(corpus, size=SIZE, overlap=OVERLAP)
    pools = retrieval.variable_pools(arrays, retrieval.VariableSet.from_specs(spec_df))
    chosen = {}
    for m in retrieval.pool_members(pools, "pool_idx").collect():
        chosen.setdefault((m.source_pos, int(m.variable[1:])), set()).add(m.chunk_id)
    for r in arrays.collect():
        every = {c.chunk_id: c for c in r.chunks}
        for j, (sections, keywords) in enumerate(specs):
            pool = chosen.get((r.source_pos, j), set())
            in_scope = {i for i, c in every.items() if c.section in (sections or ())}
            with_keyword = {i for i, c in every.items() if any(k in c.text.lower() for k in keywords or ())}
            assert bool(pool) == bool(every)
            # One chunk in scope, or with a keyword within the scope, shuts out all others.
            assert not in_scope or pool <= in_scope
            scope = in_scope or set(every)
            assert pool <= scope
            assert not scope & with_keyword or pool == scope & with_keyword
            assert scope & with_keyword or pool == scope
