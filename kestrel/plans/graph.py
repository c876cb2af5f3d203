"""Link-graph jobs over a text edge list: parsing, degrees, summaries and link ranking.

Edges stay flat (one row per link) everywhere, so no page's neighbour list
has to fit in memory. Counts and degrees are aggregates that combine on the
map side, which keeps hub pages (many in-links) from concentrating in one
task. The rank recurrence joins each round's ranks to the links, which are
persisted once: ranks are broadcast while their rows and bytes are bounded;
otherwise the links are partitioned once by (source, chunk), a page with a
huge out-list being split into chunks, and each round shuffles only the
ranks to them.
"""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.numbers import required
from kestrel.functions.text import space_fields
from kestrel.operators.topk import top_k
from kestrel.plans.typed_sql import DISTINCT_EDGES, EDGE_FIELDS, PARSED_EDGES
from kestrel.runtime import DEFAULT_BROADCAST_MAX_ROWS, broadcast_if_small, fits_broadcast, run_dir
from kestrel.sources.lines import load_lines

# Constants of the rank recurrence: rank = BASE + DAMPING * incoming share.
BASE = 0.15
DAMPING = 0.85
ROUNDS = 10
# Rounds between saved rank tables when only the final ranks are wanted.
SAVE_EVERY = 5
# Ranks are broadcast to the links while they have at most this many rows
# and bytes; larger rank tables move to the links by a shuffle instead.
RANK_BROADCAST_MAX_ROWS = 1_000_000
RANK_BROADCAST_MAX_BYTES = 128 * 1024 * 1024


# --- parsing ------------------------------------------------------------------


def parse_edges(lines: DataFrame, column: str = "value") -> DataFrame:
    """(src, dst) per line: trailing spaces dropped, split at single spaces.

    The second field may be empty; further fields are ignored; a line with
    fewer than two fields fails the job.
    """
    fields = space_fields(F.col(column))
    dst = F.when(F.size(fields) >= 2, fields[1])
    return lines.select(
        fields[0].alias("src"),
        required(dst, F.col(column), "edge line without two fields").alias("dst"),
    )


def edge_line_anomalies(lines: DataFrame, column: str = "value") -> DataFrame:
    """Lines with other than two fields, or an empty source or target, as stored."""
    parts = space_fields(F.col(column))
    checked = lines.select(F.col(column).alias("value"), F.size(parts).cast("int").alias("fields"), parts.alias("parts"))
    src, dst = F.get(F.col("parts"), 0), F.get(F.col("parts"), 1)
    bad = (F.col("fields") != 2) | (F.coalesce(src, F.lit("")) == "") | (F.coalesce(dst, F.lit("")) == "")
    return checked.filter(bad).select("value", "fields")


def reverse_edges(edges: DataFrame) -> DataFrame:
    """Every link with source and target swapped."""
    return edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))


def distinct_edges(edges: DataFrame) -> DataFrame:
    """The distinct (src, dst) links; self-links stay."""
    return edges.select("src", "dst").distinct()


# --- neighbourhoods and degrees -------------------------------------------------


def adjacency_lists(edges: DataFrame) -> DataFrame:
    """Each source with its distinct targets in code-point order."""
    return distinct_edges(edges).groupBy("src").agg(F.sort_array(F.collect_list("dst")).alias("targets"))


def edge_groups(edges: DataFrame) -> DataFrame:
    """Each source with the target of every line, repeats kept, in code-point order.

    Lines are first counted per (src, dst), so the gathering step sees one
    row per distinct link and only the final array repeats targets.
    """
    counted = edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n"))
    # An array cannot hold more repeats than an int counts; such a link fails the job instead of wrapping around.
    repeats = F.when(F.col("n") < 2**31, F.col("n").cast("int")).otherwise(
        F.raise_error(F.lit("a link is on too many lines for one array"))
    )
    counted = counted.select("src", "dst", repeats.alias("n"))
    grouped = counted.groupBy("src").agg(
        F.sum("n").alias("links"), F.sort_array(F.collect_list(F.struct("dst", "n"))).alias("pairs")
    )
    targets = F.flatten(F.transform("pairs", lambda p: F.array_repeat(p["dst"], p["n"])))
    return grouped.select("src", "links", targets.alias("targets"))


def out_degree(edges: DataFrame) -> DataFrame:
    """Distinct targets per source."""
    return distinct_edges(edges).groupBy("src").agg(F.count(F.lit(1)).alias("out_degree"))


def in_link_counts(edges: DataFrame) -> DataFrame:
    """Distinct sources per target."""
    counted = distinct_edges(edges).groupBy("dst").agg(F.count(F.lit(1)).alias("in_links"))
    return counted.select(F.col("dst").alias("id"), "in_links")


def initial_ranks(edges: DataFrame) -> DataFrame:
    """Rank 1.0 for every page that links out."""
    return edges.select(F.col("src").alias("id")).distinct().select("id", F.lit(1.0).alias("rank"))


def dangling_pages(edges: DataFrame) -> DataFrame:
    """Targets that never link out.

    Both sides are reduced to distinct pages before the anti-join, so a page
    on many lines is shuffled once per map task, not once per line.
    """
    targets = edges.select(F.col("dst").alias("id")).distinct()
    return targets.join(edges.select(F.col("src").alias("id")).distinct(), "id", "left_anti")


def unreferenced_sources(edges: DataFrame) -> DataFrame:
    """Sources that no line links to (a self-link counts as a link)."""
    sources = edges.select(F.col("src").alias("id")).distinct()
    return sources.join(edges.select(F.col("dst").alias("id")).distinct(), "id", "left_anti")


def self_loops(edges: DataFrame) -> DataFrame:
    """Pages linking to themselves, with the number of lines saying so."""
    loops = edges.filter(F.col("src") == F.col("dst"))
    return loops.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("lines"))


def graph_summary(edges: DataFrame) -> DataFrame:
    """One row: lines, distinct links, pages, sources, dangling pages, self-linking pages.

    One aggregation per page collects its roles, then one global aggregation
    counts them, so the profile costs two shuffles of reduced rows.
    """
    links = edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n"))
    as_source = links.select(
        F.col("src").alias("page"),
        F.lit(1).alias("out"),
        F.lit(0).alias("inn"),
        (F.col("src") == F.col("dst")).cast("int").alias("loop"),
        F.lit(1).alias("edges"),
        F.col("n").alias("lines"),
    )
    as_target = links.select(
        F.col("dst").alias("page"), F.lit(0), F.lit(1), F.lit(0), F.lit(0), F.lit(0).cast("bigint")
    ).toDF(*as_source.columns)
    per_page = as_source.unionByName(as_target).groupBy("page").agg(
        F.max("out").alias("out"),
        F.max("inn").alias("inn"),
        F.max("loop").alias("loop"),
        F.sum("edges").alias("edges"),
        F.sum("lines").alias("lines"),
    )
    return per_page.agg(
        F.coalesce(F.sum("lines"), F.lit(0)).cast("bigint").alias("lines"),
        F.coalesce(F.sum("edges"), F.lit(0)).cast("bigint").alias("edges"),
        F.count(F.lit(1)).alias("pages"),
        F.coalesce(F.sum("out"), F.lit(0)).cast("bigint").alias("sources"),
        F.count_if((F.col("inn") == 1) & (F.col("out") == 0)).alias("dangling"),
        F.coalesce(F.sum("loop"), F.lit(0)).cast("bigint").alias("self_loops"),
    )


# --- link ranking ---------------------------------------------------------------


# A source's links are split into chunks of at most about this many targets,
# each chunk its own partition key, so a page that links to a large share of
# all pages is spread over many tasks instead of one.
LINKS_PER_CHUNK = 100_000


def rank_links(
    links: DataFrame, degree_max_rows: int = DEFAULT_BROADCAST_MAX_ROWS, per_chunk: int = LINKS_PER_CHUNK
) -> DataFrame:
    """Distinct ``links`` with their source's out-degree: ``src, dst, outdeg``.

    The degree table has one row per source; it is broadcast when measured
    small, so the links are not shuffled by source to meet it. Otherwise only
    the sources with over ``per_chunk`` links are broadcast, of which there are
    few, and their links stay where they are; the others meet their degree by a
    shuffle in which no source is large.
    """
    degree = links.groupBy("src").agg(F.count(F.lit(1)).cast("double").alias("outdeg"))
    if fits_broadcast(degree, degree_max_rows):
        return links.join(F.broadcast(degree), "src").select("src", "dst", "outdeg")
    hot = broadcast_if_small(degree.filter(F.col("outdeg") > per_chunk))
    others = links.join(hot, "src", "left_anti").join(degree.filter(F.col("outdeg") <= per_chunk), "src")
    return links.join(hot, "src").unionByName(others).select("src", "dst", "outdeg")


def rank_round(
    links: DataFrame, ranks: DataFrame, base: float = BASE, damping: float = DAMPING, broadcast_ranks: bool | None = None
) -> DataFrame:
    """One round: each ranked source shares its rank equally among its targets.

    A page that receives no share has no row in the result. ``broadcast_ranks``
    says whether the ranks are known to be small enough to broadcast; when it
    is not given they are counted first.
    """
    if broadcast_ranks is None:
        side = broadcast_if_small(ranks, RANK_BROADCAST_MAX_ROWS)
    else:
        side = F.broadcast(ranks) if broadcast_ranks else ranks
    ranked_links = links.join(side, links["src"] == side["id"])
    shares = ranked_links.select("dst", (F.col("rank") / F.col("outdeg")).alias("share"))
    summed = shares.groupBy("dst").agg(F.sum("share").alias("incoming"))
    return summed.select(F.col("dst").alias("id"), (F.lit(base) + F.lit(damping) * F.col("incoming")).alias("rank"))


def ranks_fit_broadcast(links: DataFrame, max_rows: int | None = None, max_bytes: int = RANK_BROADCAST_MAX_BYTES) -> bool:
    """Whether every round's ranks fit the broadcast bounds on rows and bytes.

    Ranked pages are sources (round 0) or targets (later rounds), so the
    links' row count and the bytes of their page ids bound every round's
    ranks; only when that bound is too loose are the distinct pages measured.
    """
    bound = RANK_BROADCAST_MAX_ROWS if max_rows is None else max_rows

    def fits(pages_rows: int, id_bytes: int) -> bool:
        # Each rank row is its page id plus an eight-byte rank.
        return pages_rows <= bound and id_bytes + 8 * pages_rows <= max_bytes

    id_bytes = F.coalesce(F.sum(F.octet_length("src") + F.octet_length("dst")), F.lit(0))
    n_links, link_bytes = links.agg(F.count(F.lit(1)), id_bytes).first()
    if fits(n_links, link_bytes):
        return True
    pages = links.select(F.col("src").alias("id")).union(links.select(F.col("dst").alias("id"))).distinct()
    n_pages, page_bytes = pages.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.octet_length("id")), F.lit(0))).first()
    return fits(n_pages, page_bytes)


# --- ranks too many to broadcast: links partitioned once by (source, chunk) ---------


def _chunk_count(per_chunk: int) -> F.Column:
    return F.ceil(F.col("outdeg") / F.lit(per_chunk)).cast("int")


def keyed_links(links: DataFrame, partitions: int, per_chunk: int = LINKS_PER_CHUNK) -> DataFrame:
    """Links keyed by ``slot`` = (source, chunk) and hash-partitioned on it.

    Most sources have one chunk (0); a source with more than ``per_chunk``
    links spreads them over chunks by a hash of the target.
    """
    pieces = _chunk_count(per_chunk)
    chunk = F.when(pieces > 1, F.pmod(F.xxhash64("dst"), pieces)).otherwise(F.lit(0)).cast("int")
    keyed = links.select(F.struct(F.col("src"), chunk.alias("chunk")).alias("slot"), "dst", "outdeg")
    return keyed.repartition(partitions, "slot")


def hot_chunks(links: DataFrame, per_chunk: int = LINKS_PER_CHUNK) -> DataFrame:
    """One row per (source, chunk) of the sources split into several chunks.

    There are at most about twice as many rows as links divided by
    ``per_chunk``, so the table stays small next to the links.
    """
    hot = links.filter(F.col("outdeg") > per_chunk).select("src", "outdeg").distinct()
    return hot.select(F.col("src").alias("hot_src"), F.explode(F.sequence(F.lit(0), _chunk_count(per_chunk) - 1)).alias("chunk"))


def rank_round_keyed(
    keyed: DataFrame, chunks: DataFrame, ranks: DataFrame, base: float = BASE, damping: float = DAMPING
) -> DataFrame:
    """One round against links partitioned by slot: only the ranks move to meet them.

    Each rank is copied to every chunk of its page (hot pages only), then
    shuffled by slot into the partitioning the links already have.
    """
    expanded = ranks.join(chunks, ranks["id"] == chunks["hot_src"], "left")
    slots = expanded.select(
        F.struct(F.col("id").alias("src"), F.coalesce(F.col("chunk"), F.lit(0)).alias("chunk")).alias("slot"), "rank"
    )
    shares = keyed.join(slots, "slot").select("dst", (F.col("rank") / F.col("outdeg")).alias("share"))
    summed = shares.groupBy("dst").agg(F.sum("share").alias("incoming"))
    return summed.select(F.col("dst").alias("id"), (F.lit(base) + F.lit(damping) * F.col("incoming")).alias("rank"))


def rank_rounds(
    spark: SparkSession,
    edges: DataFrame,
    rounds: int = ROUNDS,
    base: float = BASE,
    damping: float = DAMPING,
    work_dir: str | None = None,
    save_every: int = 1,
    broadcast_max_rows: int | None = None,
    per_chunk: int = LINKS_PER_CHUNK,
) -> list[DataFrame]:
    """Ranks after round 0 (the start) through ``rounds``.

    The links are persisted once and reused by every round. When the pages
    fit the broadcast bound, each round broadcasts the ranks to the links,
    which never move. Otherwise the links are partitioned once by (source,
    chunk) and each round shuffles only the ranks to them.

    Every ``save_every`` rounds, and after the last, the ranks are written as
    Parquet under ``work_dir`` (by default a fresh folder in the session's
    shared checkpoint folder) and read back: that cuts the growing lineage
    and lets a lost executor's work be read instead of recomputed from the
    first round. Rounds in between stay lazy; each is computed once, as the
    input of the next.
    """
    work_dir = work_dir or run_dir(spark, "page_rank")
    # Distinct links are kept while the degrees are measured and joined.
    distinct = distinct_edges(edges).persist(StorageLevel.MEMORY_AND_DISK)
    degree_rows = DEFAULT_BROADCAST_MAX_ROWS if broadcast_max_rows is None else broadcast_max_rows
    links = rank_links(distinct, degree_rows, per_chunk).persist(StorageLevel.MEMORY_AND_DISK)
    cached = [links]
    fits = ranks_fit_broadcast(links, broadcast_max_rows)
    distinct.unpersist()
    if fits:

        def step(ranks: DataFrame) -> DataFrame:
            return rank_round(links, ranks, base, damping, True)

    else:
        partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        keyed = keyed_links(links, partitions, per_chunk).persist(StorageLevel.MEMORY_AND_DISK)
        chunks = broadcast_if_small(hot_chunks(links, per_chunk))
        cached.append(keyed)

        def step(ranks: DataFrame) -> DataFrame:
            return rank_round_keyed(keyed, chunks, ranks, base, damping)

    def saved(ranks: DataFrame, i: int) -> DataFrame:
        path = f"{work_dir}/round={i}"
        ranks.write.parquet(path)
        return spark.read.parquet(path)

    ranks = saved(initial_ranks(links), 0)
    history = [ranks]
    for i in range(1, rounds + 1):
        ranks = step(ranks)
        if i % save_every == 0 or i == rounds:
            ranks = saved(ranks, i)
        history.append(ranks)
    for frame in cached:
        frame.unpersist()
    return history


def page_rank(
    spark: SparkSession,
    edges: DataFrame,
    rounds: int = ROUNDS,
    base: float = BASE,
    damping: float = DAMPING,
    save_every: int = SAVE_EVERY,
) -> DataFrame:
    """Ranks after ``rounds`` rounds; pages without a ranked in-link have disappeared."""
    return rank_rounds(spark, edges, rounds, base, damping, save_every=save_every)[-1]


def rank_trace(history: list[DataFrame]) -> DataFrame:
    """Per round: ranked pages and the sum of their ranks (0 when none)."""
    per_round = [
        ranks.agg(
            F.lit(i).cast("int").alias("round"),
            F.count(F.lit(1)).alias("pages"),
            F.coalesce(F.sum("rank"), F.lit(0.0)).alias("rank_sum"),
        )
        for i, ranks in enumerate(history)
    ]
    trace = per_round[0]
    for frame in per_round[1:]:
        trace = trace.unionByName(frame)
    return trace


def rank_convergence(history: list[DataFrame]) -> DataFrame:
    """Per round from 1: how far ranks still move, and pages that enter or leave.

    ``max_change`` is the largest absolute rank change among pages ranked in
    both this round and the previous one (null when there is none).
    """
    per_round = []
    for i in range(1, len(history)):
        before = history[i - 1].select("id", F.col("rank").alias("before"))
        after = history[i].select("id", F.col("rank").alias("after"))
        both = before.join(after, "id", "full_outer")
        per_round.append(
            both.agg(
                F.lit(i).cast("int").alias("round"),
                F.max(F.abs(F.col("after") - F.col("before"))).alias("max_change"),
                F.count_if(F.col("before").isNull()).alias("entered"),
                F.count_if(F.col("after").isNull()).alias("left"),
            )
        )
    return reduce(DataFrame.unionByName, per_round)


def top_ranked(ranks: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best-ranked pages, ties by id, numbered 1 to k."""
    ranked = top_k(ranks, [F.desc("rank"), F.asc("id")], k, rank_name="position")
    return ranked.select(F.col("position").cast("int").alias("position"), "id", "rank")


# --- jobs over a data set folder -------------------------------------------------
# Each NAME_job(spark, data_dir) reads the tables it needs from a data set
# folder of one Parquet table per name and runs NAME above on them.


def load_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed links of the data set's edge-list lines."""
    return parse_edges(load_lines(spark, data_dir, "link_lines"))


def parse_edges_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_edges(spark, data_dir)


def edge_line_anomalies_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return edge_line_anomalies(load_lines(spark, data_dir, "link_lines"))


def distinct_edges_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_edges(load_edges(spark, data_dir))


def adjacency_lists_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return adjacency_lists(load_edges(spark, data_dir))


def edge_groups_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return edge_groups(load_edges(spark, data_dir))


def out_degree_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return out_degree(load_edges(spark, data_dir))


def in_link_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return in_link_counts(load_edges(spark, data_dir))


def reverse_edges_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reverse_edges(load_edges(spark, data_dir))


def initial_ranks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return initial_ranks(load_edges(spark, data_dir))


def dangling_pages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return dangling_pages(load_edges(spark, data_dir))


def unreferenced_sources_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return unreferenced_sources(load_edges(spark, data_dir))


def self_loops_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return self_loops(load_edges(spark, data_dir))


def graph_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph_summary(load_edges(spark, data_dir))


def rank_step_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return page_rank(spark, load_edges(spark, data_dir), rounds=1)


def page_rank_job(spark: SparkSession, data_dir: str, rounds: int = ROUNDS) -> DataFrame:
    return page_rank(spark, load_edges(spark, data_dir), rounds)


def page_rank_trace_job(spark: SparkSession, data_dir: str, rounds: int = ROUNDS) -> DataFrame:
    return rank_trace(rank_rounds(spark, load_edges(spark, data_dir), rounds))


def rank_convergence_job(spark: SparkSession, data_dir: str, rounds: int = ROUNDS) -> DataFrame:
    return rank_convergence(rank_rounds(spark, load_edges(spark, data_dir), rounds))


def top_ranked_pages_job(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return top_ranked(page_rank(spark, load_edges(spark, data_dir)), k)


# --- expected-result SQL (DuckDB, over the raw tables) ------------------------------------

_EDGES = f"WITH {PARSED_EDGES}, {DISTINCT_EDGES}"

PARSE_EDGES_SQL = f"WITH {PARSED_EDGES} SELECT src, dst FROM parsed_edges"

EDGE_LINE_ANOMALIES_SQL = f"""
SELECT value, CAST(len(f) AS INTEGER) AS fields FROM (
  SELECT value, CASE WHEN value <> '' AND rtrim(value, ' ') = '' THEN []::VARCHAR[]
                     ELSE {EDGE_FIELDS} END AS f FROM link_lines)
WHERE len(f) <> 2 OR coalesce(f[1], '') = '' OR coalesce(f[2], '') = ''
"""

DISTINCT_EDGES_SQL = f"{_EDGES} SELECT src, dst FROM distinct_edges"

ADJACENCY_LISTS_SQL = f"{_EDGES} SELECT src, list(dst ORDER BY dst) AS targets FROM distinct_edges GROUP BY src"

EDGE_GROUPS_SQL = f"""{_EDGES}
SELECT src, CAST(count(*) AS BIGINT) AS links, list(dst ORDER BY dst) AS targets FROM parsed_edges GROUP BY src
"""

OUT_DEGREE_SQL = f"{_EDGES} SELECT src, CAST(count(*) AS BIGINT) AS out_degree FROM distinct_edges GROUP BY src"

IN_LINK_COUNTS_SQL = f"{_EDGES} SELECT dst AS id, CAST(count(*) AS BIGINT) AS in_links FROM distinct_edges GROUP BY dst"

REVERSE_EDGES_SQL = f"WITH {PARSED_EDGES} SELECT dst AS src, src AS dst FROM parsed_edges"

INITIAL_RANKS_SQL = f"{_EDGES} SELECT DISTINCT src AS id, CAST(1.0 AS DOUBLE) AS rank FROM distinct_edges"

DANGLING_PAGES_SQL = f"""{_EDGES}
SELECT DISTINCT dst AS id FROM distinct_edges WHERE dst NOT IN (SELECT src FROM distinct_edges)
"""

UNREFERENCED_SOURCES_SQL = f"""{_EDGES}
SELECT DISTINCT src AS id FROM distinct_edges WHERE src NOT IN (SELECT dst FROM distinct_edges)
"""

SELF_LOOPS_SQL = f"""WITH {PARSED_EDGES}
SELECT src AS id, CAST(count(*) AS BIGINT) AS lines FROM parsed_edges WHERE src = dst GROUP BY src
"""

GRAPH_SUMMARY_SQL = f"""{_EDGES}
SELECT (SELECT CAST(count(*) AS BIGINT) FROM parsed_edges) AS lines,
       (SELECT CAST(count(*) AS BIGINT) FROM distinct_edges) AS edges,
       (SELECT CAST(count(*) AS BIGINT) FROM (SELECT src FROM distinct_edges UNION SELECT dst FROM distinct_edges)) AS pages,
       (SELECT CAST(count(DISTINCT src) AS BIGINT) FROM distinct_edges) AS sources,
       (SELECT CAST(count(DISTINCT dst) AS BIGINT) FROM distinct_edges
         WHERE dst NOT IN (SELECT src FROM distinct_edges)) AS dangling,
       (SELECT CAST(count(DISTINCT src) AS BIGINT) FROM distinct_edges WHERE src = dst) AS self_loops
"""


def _rank_rounds_sql(rounds: int) -> str:
    """Chained CTEs r0 .. r<rounds>, one per round of the recurrence."""
    ctes = [
        PARSED_EDGES,
        DISTINCT_EDGES,
        "deg AS (SELECT src, CAST(count(*) AS DOUBLE) AS outdeg FROM distinct_edges GROUP BY src)",
        "links AS (SELECT e.src, e.dst, d.outdeg FROM distinct_edges e JOIN deg d ON e.src = d.src)",
        "r0 AS (SELECT DISTINCT src AS id, CAST(1.0 AS DOUBLE) AS rank FROM distinct_edges)",
    ]
    for i in range(1, rounds + 1):
        ctes.append(
            f"r{i} AS (SELECT l.dst AS id, CAST(0.15 AS DOUBLE) + CAST(0.85 AS DOUBLE) * sum(r.rank / l.outdeg) AS rank "
            f"FROM links l JOIN r{i - 1} r ON l.src = r.id GROUP BY l.dst)"
        )
    return "WITH " + ",\n".join(ctes)


PAGE_RANK_SQL = _rank_rounds_sql(ROUNDS) + f"\nSELECT id, rank FROM r{ROUNDS}"

RANK_STEP_SQL = _rank_rounds_sql(1) + "\nSELECT id, rank FROM r1"

PAGE_RANK_TRACE_SQL = _rank_rounds_sql(ROUNDS) + "\n" + "\nUNION ALL\n".join(
    f"SELECT CAST({i} AS INTEGER) AS round, CAST(count(*) AS BIGINT) AS pages, "
    f"coalesce(sum(rank), CAST(0 AS DOUBLE)) AS rank_sum FROM r{i}"
    for i in range(ROUNDS + 1)
)

TOP_RANKED_PAGES_SQL = _rank_rounds_sql(ROUNDS) + f"""
SELECT CAST(row_number() OVER (ORDER BY rank DESC, id) AS INTEGER) AS position, id, rank
FROM r{ROUNDS} ORDER BY rank DESC, id LIMIT 10
"""

RANK_CONVERGENCE_SQL = _rank_rounds_sql(ROUNDS) + "\n" + "\nUNION ALL\n".join(
    f"SELECT CAST({i} AS INTEGER) AS round, max(abs(b.rank - a.rank)) AS max_change, "
    f"CAST(count(*) FILTER (WHERE a.id IS NULL) AS BIGINT) AS entered, "
    f"CAST(count(*) FILTER (WHERE b.id IS NULL) AS BIGINT) AS \"left\" "
    f"FROM r{i - 1} a FULL OUTER JOIN r{i} b ON a.id = b.id"
    for i in range(1, ROUNDS + 1)
)
