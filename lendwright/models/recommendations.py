"""Book recommendations based on co-borrowing clusters and overall popularity.

Books that the same members repeatedly borrow are grouped into a cluster (the `shelf` column) by
label propagation on the bipartite member-book graph (Barber and Clark, "Detecting Network
Communities by Propagating Labels Under Constraints", 2009). Every loan is treated the same way
regardless of the length of its member's history, and no book pairs are generated, so the cost is
linear in the number of loans.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendwright.operators.joins import join_skewed, union_all
from lendwright.operators.loans import with_parent_keys
from lendwright.operators.ordered import (
    accumulate,
    first_per_group,
    repeat_rows,
    top_per_group,
)
from lendwright.schema import BOOKS, MEMBERS
from lendwright.session import (
    ScratchTables,
    get_shuffle_partitions,
    write_scratch_table,
)
from lendwright.sources.library import Library

# Subtracted from a member's loan count in each cluster to discount chance borrowing.
COINCIDENCE = 0.8

# Smoothing prior added to each cluster's reader count, so tiny clusters cannot inflate scores.
PRIOR_READERS = 20

# Weight of the global popularity prior, in pseudo-loans per member.
PRIOR_LOANS = 5

# Members and books with more loans than this are salted across multiple tasks.
LOANS_PER_PIECE = 4096

# Books per page. Clusters are paginated so that one integer bitmask covers a whole page.
PAGE = 32

# Sentinel cluster ID for the global popularity ranking, searched as a cluster with zero affinity.
CHART = -1


def recommend_books(
    library: Library, before: date, count: int = 10, passes: int = 4
) -> DataFrame:
    """Return the top `count` books for each member, excluding those already borrowed.

    Trains for `passes` iterations on loans of known members and books issued earlier than `before`.
    A book's `score` is the member's loans from its cluster times its share of the cluster's
    readers, plus a small term for its share of all readers. The ranking by that score is exact.
    """
    pairs = _borrowing_history(library, before)
    books = _rank_by_popularity(pairs)
    weights = pairs.groupBy("member_id").agg(F.sum("loans").alias("member_id_weight"))
    indexed = join_skewed(
        pairs, books.select("isbn", "book", "book_weight"), "isbn"
    ).drop("isbn")
    history = write_scratch_table(
        join_skewed(indexed, weights, "member_id", like=pairs)
    )
    clustered = _on_shelves(books, history, passes)
    pages = _build_pages(clustered)
    candidates = _prune_candidate_pages(
        _candidate_pages(history, clustered, count), pages, count
    )

    # Candidates per member are now bounded, so one shuffle is enough to deduplicate and rank them.
    scored = (
        join_skewed(candidates, pages, ["shelf", "page"])
        .select("member_id", "floor", F.inline(_top_unseen_books(count)))
        .filter(F.col("score") >= F.col("floor"))
        .drop("floor")
        .repartition(get_shuffle_partitions(pages.sparkSession), "member_id")
        .groupBy("member_id", "book", "isbn")
        .agg(F.max("score").alias("score"))
    )
    top_books = top_per_group(scored, ["member_id"], [F.desc("score"), "book"], count)
    return top_books.select("member_id", "place", "isbn", "score")


def _borrowing_history(library: Library, before: date) -> DataFrame:
    """Count the `loans` issued before the cutoff for each pair of known member and book."""
    loans = with_parent_keys(library.loans.filter(F.col("issued_date") < before))
    return write_scratch_table(
        loans.groupBy("member_id", "isbn")
        .agg(F.count("*").alias("loans"))
        .transform(join_skewed, library.keys(BOOKS.name), "isbn", like=loans)
        .transform(join_skewed, library.keys(MEMBERS.name), "member_id", like=loans)
    )


def _rank_by_popularity(history: DataFrame) -> DataFrame:
    """Return each book's `readers`, reader share (`popularity`) and zero-based rank (`book`)."""
    totals = F.count("*").alias("readers"), F.sum("loans").alias("book_weight")
    books = write_scratch_table(history.groupBy("isbn").agg(*totals))
    # Most books have very few readers; hash-based jitter spreads these ties across range buckets.
    sort_key = F.pmod(F.xxhash64("isbn"), F.lit(1 << 20)) / (1 << 20) - F.col("readers")
    ranked = accumulate(books, [], sort_key, {"book": (F.sum, F.lit(1))}, ties=["isbn"])
    popularity = F.col("readers") / max(history.count(), 1)
    return write_scratch_table(
        ranked.fillna({"book": 0}).withColumn("popularity", popularity)
    )


def _on_shelves(books: DataFrame, history: DataFrame, passes: int) -> DataFrame:
    """Add each book's cluster (`shelf`), its zero-based rank (`slot`) and reader `share` in it."""
    total_loans = history.agg(F.sum("loans")).first()[0] or 1
    with (
        ScratchTables(books.sparkSession) as scratch,
        _partitioned_edges(history, "member_id", "book") as to_members,
        _partitioned_edges(history, "book", "member_id") as to_books,
    ):
        # Initialize each book as its own cluster.
        labels = books.select("book", "book", "book_weight").toDF(
            "book", "shelf", "weight"
        )
        sides = [(to_members, "member_id", "book"), (to_books, "book", "member_id")]
        for edges, own, other in sides * passes:
            labels = scratch.write(
                _assign_clusters(edges, own, other, labels, total_loans)
            )
            scratch.keep_only(labels)

        clustered = scratch.write(books.join(labels.drop("weight"), "book"))
        sizes = clustered.groupBy("shelf").agg(
            (F.sum("readers") + PRIOR_READERS).alias("size")
        )
        ranked = accumulate(
            clustered, ["shelf"], F.col("book"), {"slot": (F.sum, F.lit(1))}
        )
        sized = join_skewed(ranked.fillna({"slot": 0}), sizes, "shelf", like=clustered)
        return write_scratch_table(
            sized.withColumn("share", F.col("readers") / F.col("size"))
        )


@contextmanager
def _partitioned_edges(history: DataFrame, own: str, other: str) -> Iterator[DataFrame]:
    """Cache the edges partitioned by the salted `other` key, so iterations do not reshuffle."""
    salt = F.pmod(F.xxhash64(own), _chunk_count(f"{other}_weight")).alias("piece")
    edges = (
        history.select(
            other, salt, own, F.col(f"{own}_weight").alias("weight"), "loans"
        )
        .repartition(get_shuffle_partitions(history.sparkSession), other, "piece")
        .sortWithinPartitions(other, "piece")
        .persist()
    )
    try:
        # Spark only uses a cache's partitioning once the cache is materialized.
        edges.count()
        yield edges
    finally:
        edges.unpersist()


def _chunk_count(weight: str) -> Column:
    return F.ceil(F.col(weight) / LOANS_PER_PIECE)


def _assign_clusters(
    edges: DataFrame, own: str, other: str, labels: DataFrame, total_loans: int
) -> DataFrame:
    """Assign each `own` node to the cluster where its loans most exceed the expected count.

    `labels` holds the `other` nodes with their cluster (`shelf`) and loan count (`weight`).
    """

    def select_best_cluster(votes: DataFrame) -> DataFrame:
        excess = F.sum("loans") - F.col("weight") / total_loans * F.col("shelf_loans")
        totals = votes.groupBy(own, "weight", "shelf", "shelf_loans").agg(
            excess.alias("excess")
        )
        return first_per_group(totals, [own], [F.desc("excess"), "shelf"])

    clusters = labels.groupBy("shelf").agg(F.sum("weight").alias("shelf_loans"))
    salt = F.explode(F.sequence(F.lit(0), _chunk_count("weight") - 1)).alias("piece")
    salted = join_skewed(labels, clusters, "shelf").select(
        other, salt, "shelf", "shelf_loans"
    )
    votes = edges.join(salted.hint("merge"), [other, "piece"]).drop(other, "piece")

    # Most nodes' votes are shuffled directly to one task. Hot keys are partially aggregated first.
    is_hot_key = F.col("weight") > LOANS_PER_PIECE
    splits = votes.filter(~is_hot_key).repartition(own), votes.filter(is_hot_key)
    return union_all(map(select_best_cluster, splits)).select(own, "shelf", "weight")


def _build_pages(clustered: DataFrame) -> DataFrame:
    """Paginate each cluster and the global ranking into one sorted `books` array per `page`."""
    global_ranking = clustered.withColumns(
        {"shelf": F.lit(CHART), "slot": F.col("book")}
    )
    book = F.struct(
        _page_offset("slot").alias("line"), "book", "isbn", "share", "popularity"
    )
    return write_scratch_table(
        clustered.unionByName(global_ranking)
        .groupBy("shelf", _page_number("slot"))
        .agg(F.sort_array(F.collect_list(book)).alias("books"))
    )


def _page_number(slot: str) -> Column:
    return F.floor(F.col(slot) / PAGE).alias("page")


def _page_offset(slot: str) -> Column:
    return (F.col(slot) % PAGE).cast("int")


def _candidate_pages(history: DataFrame, clustered: DataFrame, count: int) -> DataFrame:
    """Return each member's candidate pages, with cluster affinity (`taste`) and a `seen` bitmask.

    The order within a cluster, or the global ranking, is the same for all members. If a member has
    borrowed n of its books, the first n + `count` always include the top `count` unseen ones.
    """
    labeled = write_scratch_table(
        join_skewed(
            history.drop("book_weight"),
            clustered.select("book", "shelf", "slot"),
            "book",
        )
    )
    seen = labeled.unionByName(
        labeled.withColumns({"shelf": F.lit(CHART), "slot": F.col("book")})
    )
    affinity = F.when(F.col("shelf") == CHART, 0.0).otherwise(
        F.sum("loans") - COINCIDENCE
    )
    affinities = seen.groupBy("member_id", "shelf").agg(
        F.ceil((F.count("*") + count) / PAGE).alias("pages"), affinity.alias("taste")
    )
    seen_masks = (
        seen.filter(
            F.col("slot") - _page_offset("slot") < F.col("member_id_weight") + count
        )
        .groupBy("member_id", "shelf", _page_number("slot"))
        .agg(F.bit_or(F.pow(F.lit(2), _page_offset("slot")).cast("long")).alias("seen"))
    )
    pages = (
        repeat_rows(affinities, F.col("pages"))
        .drop("pages")
        .withColumnRenamed("copy", "page")
    )
    candidates = pages.join(
        seen_masks.hint("merge"), ["member_id", "shelf", "page"], "left"
    )
    return write_scratch_table(candidates.fillna({"seen": 0}))


def _top_unseen_books(count: int) -> Column:
    """Return the first `count` books on a page that the member has not borrowed, with scores."""

    def score_book(book: Column) -> Column:
        score = F.col("taste") * book["share"] + PRIOR_LOANS * book["popularity"]
        return book.withField("score", score).dropFields("line", "share", "popularity")

    unseen = F.filter("books", lambda book: F.getbit("seen", book["line"]) == 0)
    return F.transform(F.slice(unseen, 1, max(count, 0)), score_book)


def _prune_candidate_pages(
    candidates: DataFrame, pages: DataFrame, count: int
) -> DataFrame:
    """Keep the pages that may contain a member's top books, all of which score at least `floor`.

    On a page that yields `count` unseen books, the last one's score is a lower bound. Each book
    appears on only two pages, so the best books of the top 2 * `count` pages include enough
    distinct books to outrank all other pages.
    """
    first = F.get("offers", 0)
    last = F.get("offers", count - 1)
    bounds = {"best": first["score"], "book": first["book"], "floor": last["score"]}
    with_bounds = (
        join_skewed(candidates, pages, ["shelf", "page"])
        .withColumn("offers", _top_unseen_books(count))
        .withColumns(bounds)
    )
    min_score = F.coalesce(
        F.max("floor").over(Window.partitionBy("member_id")), F.lit(0.0)
    )
    return write_scratch_table(
        top_per_group(with_bounds, ["member_id"], [F.desc("best"), "book"], 2 * count)
        .withColumn("floor", min_score)
        .filter(F.col("best") >= F.col("floor"))
        .select(*candidates.columns, "floor")
    )


def run_recommend_books(
    spark: SparkSession,
    data_dir: str,
    before: date = date(2025, 3, 1),
    count: int = 10,
    passes: int = 4,
) -> DataFrame:
    """Recommend books that each member has not borrowed yet."""
    return recommend_books(Library.open(spark, data_dir), before, count, passes)
