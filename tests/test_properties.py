"""Properties checked on generated input against brute-force Python versions."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from kestrel.plans import graph as gr
from kestrel.plans import people as pp
from kestrel.plans.text import words

LINE = st.text(alphabet=["a", "b", " ", "\t", "é", ",", "語"], max_size=12)
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def split_like_jvm(line: str) -> list[str]:
    """Split at single spaces, dropping trailing empty fields; an empty line is one empty field."""
    if line == "":
        return [""]
    fields = line.split(" ")
    while fields and fields[-1] == "":
        fields.pop()
    return fields


@SETTINGS
@given(st.lists(LINE, max_size=40))
def test_tokens_match_brute_force(spark, lines):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(lines)], "i int, value string")
    got = sorted(r.value for r in words(df).collect())
    want = sorted(t for v in lines for t in split_like_jvm(v))
    assert got == want


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["a", "b", "c", "d"]), st.sampled_from(["a", "b", "c", "d", ""])), min_size=1, max_size=30))
def test_ranks_match_brute_force(spark, pairs):
    lines = [f"{s} {d} tail" for s, d in pairs]
    df = spark.createDataFrame([(v,) for v in lines], "value string")
    got = {r.id: r.rank for r in gr.page_rank(spark, gr.parse_edges(df), rounds=3).collect()}
    edges = sorted({(s, d) for s, d in pairs})
    outdeg = {s: sum(1 for e in edges if e[0] == s) for s, _ in edges}
    ranks = {s: 1.0 for s, _ in edges}
    for _ in range(3):
        incoming: dict[str, float] = {}
        for s, d in edges:
            if s in ranks:
                incoming[d] = incoming.get(d, 0.0) + ranks[s] / outdeg[s]
        ranks = {p: 0.15 + 0.85 * v for p, v in incoming.items()}
    assert got.keys() == ranks.keys()
    assert all(abs(got[p] - ranks[p]) < 1e-9 for p in ranks)


def test_ranks_do_not_depend_on_partition_count(spark, sf0001):
    edges = gr.load_edges(spark, sf0001)
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        few = {r.id: r.rank for r in gr.page_rank(spark, edges.repartition(2), rounds=4).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    many = {r.id: r.rank for r in gr.page_rank(spark, edges.repartition(7), rounds=4).collect()}
    assert few.keys() == many.keys()
    assert all(abs(few[p] - many[p]) <= 1e-9 * max(1.0, abs(many[p])) for p in many)


@SETTINGS
@given(st.lists(st.tuples(st.text(alphabet=["a", "é", " ", "\t"], max_size=5), st.integers(0, 104), st.booleans()), max_size=30))
def test_people_parse_matches_brute_force(spark, people):
    # Made-up people lines with padding, signs and leading zeros.
    lines = [f"\t{name} ,{'+' if plus else ''}0{age} " for name, age, plus in people]
    df = spark.createDataFrame([(v,) for v in lines], "value string")
    got = sorted((r.name, r.age) for r in pp.parse_people(df).collect())
    want = sorted((name.strip(" \t"), age) for name, age, _ in people)
    assert got == want


ROW = st.tuples(st.one_of(st.none(), st.integers(0, 3)), st.one_of(st.none(), st.sampled_from([0.5, 4.0, 5.0])))


@SETTINGS
@given(st.lists(ROW, max_size=60), st.integers(1, 6))
def test_sorted_positions_are_gap_free_and_ordered(spark, rows, parts):
    from pyspark.sql import functions as F

    from kestrel.operators.numbering import with_sorted_positions

    df = spark.createDataFrame(rows, "k bigint, r double").repartition(parts)
    placed = with_sorted_positions(df, [F.desc_nulls_last("r"), F.asc_nulls_last("k")])
    got = sorted((p.position, p.k, p.r) for p in placed.collect())
    assert [g[0] for g in got] == list(range(1, len(rows) + 1))

    def key(row):
        k, r = row
        return (r is None, -(r or 0.0), k is None, k or 0)

    assert [(g[1], g[2]) for g in got] == sorted(rows, key=key)


RATING_ROW = st.tuples(
    st.sampled_from(["1", "2", None]),
    st.sampled_from(["7", "8", "x"]),
    st.sampled_from(["4.0", "2.5", None, "NA"]),
    st.sampled_from(["10", "20", None]),
)


@SETTINGS
@given(st.lists(RATING_ROW, max_size=25), st.randoms(use_true_random=False))
def test_current_ratings_match_brute_force(spark, tmp_path_factory, rows, rng):
    from kestrel.plans.ratings import upsert_ratings
    from kestrel.sources.tables import typed_ratings

    def num(v, kind):
        return None if v is None or v in ("NA", "x") else kind(v)

    typed = [(num(u, int), num(m, int), num(r, float), num(t, int)) for u, m, r, t in rows]
    best: dict[tuple[int, int], tuple] = {}
    for u, m, r, t in typed:
        if u is None or m is None:
            continue
        key = (t is not None, t or 0, r is not None, r or 0.0)
        old = best.get((u, m))
        if old is None or key > (old[3] is not None, old[3] or 0, old[2] is not None, old[2] or 0.0):
            best[(u, m)] = (u, m, r, t)
    shuffled = list(rows)
    rng.shuffle(shuffled)
    schema = "userId string, movieId string, rating string, timestamp string"
    target = str(tmp_path_factory.mktemp("current") / "table")
    once = upsert_ratings(spark, typed_ratings(spark.createDataFrame(shuffled, schema)), target)
    first = sorted(tuple(r) for r in once.collect())
    again = upsert_ratings(spark, typed_ratings(spark.createDataFrame(rows, schema)), target)
    assert first == sorted(best.values())
    assert sorted(tuple(r) for r in again.collect()) == first


NUMBER_TEXT = st.text(alphabet=list("0123456789+-.eE a\t"), max_size=8)


@SETTINGS
@given(st.lists(NUMBER_TEXT, max_size=40))
def test_strict_typing_matches_brute_force(spark, texts):
    import re

    from pyspark.sql import functions as F

    from kestrel.functions.numbers import to_double, to_long

    def as_long(t):
        if re.fullmatch(r"[+-]?[0-9]+", t) and -(2**63) <= int(t) < 2**63:
            return int(t)
        return None

    def as_double(t):
        return float(t) if re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", t) else None

    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [(r.t, r.l, r.d) for r in df.select("t", to_long(F.col("t")).alias("l"), to_double(F.col("t")).alias("d")).collect()]
    assert got == [(t, as_long(t), as_double(t)) for t in texts]


PAGES = st.sampled_from(["a", "b", "c", ""])


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["a", "b", "c"]), PAGES), min_size=1, max_size=30))
def test_graph_profiles_match_brute_force(spark, pairs):
    lines = spark.createDataFrame([(f"{s} {d} x",) for s, d in pairs], "value string")
    edges = gr.parse_edges(lines)
    distinct = set(pairs)
    sources = {s for s, _ in distinct}
    targets = {d for _, d in distinct}
    summary = gr.graph_summary(edges).first()
    assert tuple(summary) == (
        len(pairs),
        len(distinct),
        len(sources | targets),
        len(sources),
        len(targets - sources),
        len({s for s, d in distinct if s == d}),
    )
    adjacency = {r.src: r.targets for r in gr.adjacency_lists(edges).collect()}
    assert adjacency == {s: sorted({d for x, d in distinct if x == s}) for s in sources}
    groups = {r.src: (r.links, r.targets) for r in gr.edge_groups(edges).collect()}
    assert groups == {s: (sum(1 for x, _ in pairs if x == s), sorted(d for x, d in pairs if x == s)) for s in sources}


@SETTINGS
@given(st.lists(LINE, max_size=30))
def test_token_positions_match_brute_force(spark, lines):
    from kestrel.plans.text import tokenize_numbered

    numbered = spark.createDataFrame([(i + 1, v) for i, v in enumerate(lines)], "id bigint, value string")
    got = sorted(tuple(r) for r in tokenize_numbered(numbered).collect())
    want = sorted(
        (i + 1, p + 1, t) for i, v in enumerate(lines) for p, t in enumerate(split_like_jvm(v) if v.strip(" ") or v == "" else [])
    )
    assert got == want


PERSON = st.fixed_dictionaries(
    {},
    optional={
        "name": st.one_of(st.none(), st.text(alphabet=["a", "é", '"', "\\", "語", " "], max_size=6)),
        "age": st.one_of(st.none(), st.integers(-(2**40), 2**40)),
        "city": st.text(alphabet=["x", "y"], max_size=3),
    },
)


@SETTINGS
@given(st.lists(st.tuples(PERSON, st.booleans(), st.sampled_from(["", " ", "\t"])), max_size=20))
def test_json_people_match_python(spark, people):
    import json

    lines = []
    for person, reverse, pad in people:
        items = list(person.items())
        if reverse:
            items.reverse()
        lines.append(pad + json.dumps(dict(items), ensure_ascii=reverse) + pad)
    valid, invalid = pp.people_json(spark.createDataFrame([(v,) for v in lines], "value string"))
    got = sorted(spark_rows_of(valid), key=repr)
    want = sorted(((p.get("age"), p.get("name")) for p, _, _ in people), key=repr)
    assert got == want
    assert invalid.count() == 0


def spark_rows_of(df):
    return [tuple(r) for r in df.collect()]


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.integers(-(10**6), 10**10 + 10)), max_size=40))
def test_ratings_per_year_matches_brute_force(spark, stamps):
    import datetime as dt

    from kestrel.plans.ratings import ratings_per_year
    from kestrel.sources.tables import typed_ratings

    rows = [("1", "1", "4.0", None if t is None else str(t)) for t in stamps]
    df = typed_ratings(spark.createDataFrame(rows, "userId string, movieId string, rating string, timestamp string"))
    got = sorted(tuple(r) for r in ratings_per_year(df).collect())
    counts: dict[int, int] = {}
    for t in stamps:
        if t is not None and 0 <= t < 10**10:
            year = (dt.datetime(1970, 1, 1) + dt.timedelta(seconds=t)).year
            counts[year] = counts.get(year, 0) + 1
    assert got == sorted(counts.items())


@SETTINGS
@given(st.lists(st.text(alphabet=["1", "2", "a", "é", " "], max_size=5), max_size=30))
def test_uniform_values_match_md5(spark, keys):
    import hashlib

    from kestrel.plans.movies import uniform_column

    df = spark.createDataFrame([(k, "t", "g") for k in keys], "movieId string, title string, genres string")
    got = [(r.movieId, r.u) for r in uniform_column(df).collect()]
    want = [(k, int(hashlib.md5(k.encode()).hexdigest()[:8], 16) / 4294967296 * 2 - 1) for k in keys]
    assert got == want
    assert all(-1.0 <= u < 1.0 for _, u in got)
