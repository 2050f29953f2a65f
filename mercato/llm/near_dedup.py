"""Near duplicates: MinHash posting lists find candidates, full shingle sets confirm them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.llm.graph import connected_components
from mercato.llm.storage import Workspace, id_and_text
from mercato.llm.words import mix, shingle_sets

# Two sets become a candidate when at least MATCHES of their COORDINATES MinHash values
# agree.  With similarity 0.85 they miss that with probability 2e-6, with 0.80 with 4e-4.
COORDINATES, MATCHES = 64, 40
# Two documents with so many matches share one of their rarest values up to this number.
PREFIX = COORDINATES - MATCHES + 1
# Documents of a posting list that are compared in one place.
LIST_PART = 1000
_FACTORS = np.random.Generator(np.random.PCG64(7)).integers(
    1, 1 << 63, COORDINATES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SPREAD = np.uint64(0x9E3779B97F4A7C15)


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """One row of COORDINATES values per set, each the minimum of one hash function; sets must not be empty."""
    flat = np.concatenate(sets)
    starts = np.cumsum([0] + [len(s) for s in sets[:-1]])
    return np.column_stack([np.minimum.reduceat(flat * factor, starts) for factor in _FACTORS])


def _sign(shingle: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                sets = list(shingle_sets(part["text"], shingle))
                size = np.array([len(s) for s in sets])
                some = np.flatnonzero(size)
                key = np.zeros((len(sets), 2), np.uint64)
                coordinates: list = [None] * len(sets)
                if len(some):
                    full = [sets[i] for i in some]
                    for i, values in zip(some.tolist(), signatures(full).view(np.int64)):
                        coordinates[i] = values
                        key[i] = mix(sets[i]).sum(), mix(sets[i] ^ _SPREAD).sum()
                yield pa.record_batch(
                    [part["doc_id"], pa.array(size, pa.int64()), pa.array(key[:, 0].view(np.int64)),
                     pa.array(key[:, 1].view(np.int64)), pa.array(coordinates, pa.list_(pa.int64()))],
                    ["doc_id", "n_shingles", "key_a", "key_b", "coordinates"])
    return sign


def _full_sets(shingle: int):
    def full(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = list(shingle_sets(batch["text"], shingle))
            signed = signatures(sets) if sets else []
            yield pa.record_batch([batch["doc_id"], pa.array([s.tobytes() for s in sets], pa.binary()),
                                   pa.array([row.tobytes() for row in signed], pa.binary())], ["doc_id", "shingles", "signature"])
    return full


def link_sets(sets: list[np.ndarray], signed: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that connect all sets which candidate pairs of similarity ``percent`` connect, at most one less than there are sets.

    Matches are counted between every set and those not yet reached from it,
    so pairs that are connected already are skipped.  Pairs with enough matches
    are confirmed on the full sets.
    """
    size = np.array([len(s) for s in sets])
    apart = np.ones(len(sets), bool)
    links = []
    for root in range(len(sets)):
        reached = [root] if apart[root] else []
        apart[root] = False
        while reached and apart.any():
            one = reached.pop()
            others = np.flatnonzero(apart)
            matches = np.count_nonzero(signed[others] == signed[one], axis=1)
            for other in others[matches >= MATCHES].tolist():
                common = len(np.intersect1d(sets[one], sets[other], assume_unique=True))
                if 100 * common >= percent * (size[one] + size[other] - common):
                    apart[other] = False
                    links.append((one, other))
                    reached.append(other)
    return links


def _link_cells(percent: int):
    def link(table: pa.Table) -> pa.Table:
        """Link the documents of every cell (part of a posting list) in ``table``."""
        table = table.sort_by("cell")
        cell, doc = table["cell"].to_numpy(), table["doc"].to_numpy()
        sets = [np.frombuffer(s, np.uint64) for s in table["shingles"].to_pylist()]
        signed = np.frombuffer(b"".join(table["signature"].to_pylist()), np.uint64).reshape(-1, COORDINATES)
        bounds = np.flatnonzero(np.concatenate([[True], cell[1:] != cell[:-1], [True]]))
        found = [(doc[a + i], doc[a + j]) for a, b in zip(bounds[:-1], bounds[1:]) if b - a > 1
                 for i, j in link_sets(sets[a:b], signed[a:b], percent)]
        ends = np.array(found, np.int64).reshape(-1, 2)
        return pa.table({"a": ends[:, 0], "b": ends[:, 1]})
    return link


def _verified(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Confirmed links inside each cell of ``members`` (cell, doc)."""
    buckets = 4 * int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (members.join(sets.hint("merge"), "doc").withColumn("bucket", F.pmod(F.xxhash64("cell"), F.lit(buckets)))
            .groupBy("bucket").applyInArrow(_link_cells(percent), "a long, b long").where("a != b").distinct())


def _postings(groups: DataFrame) -> DataFrame:
    """Per document its ``PREFIX`` rarest pairs of a coordinate and its value, as far as other documents share them.

    A document that shares fewer than ``MATCHES`` values with others has no
    partner and is left out.  Values are ranked by the length of their lists,
    the same for all documents.
    """
    posts = groups.select("doc", F.posexplode("coordinates").alias("coordinate", "value")).select(
        "doc", F.xxhash64("coordinate", "value").alias("list"))
    lists = (posts.groupBy("list").agg(F.count(F.lit(1)).alias("length"), F.min("doc").alias("least")).where("length > 1"))
    shared = posts.join(lists.hint("merge"), "list").groupBy("doc").agg(
        F.sort_array(F.collect_list(F.struct("length", "list", "least"))).alias("shared"))
    unshared = COORDINATES - F.size("shared")
    return (shared.where(F.size("shared") >= MATCHES)
            .select("doc", F.posexplode(F.slice("shared", F.lit(1), PREFIX - unshared)).alias("place", "post"), F.size("shared").alias("n"))
            .select("doc", "post.*", (F.col("place") == PREFIX - 1 - COORDINATES + F.col("n")).alias("widest")))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 5,
                    percent: int = 80) -> DataFrame:
    """Group documents whose sets of ``shingle``-word shingles have a Jaccard similarity of ``percent`` or more.

    Documents with equal sets are represented by one of them.  Each
    representative is posted under pairs of a MinHash coordinate and its value,
    but only under its rarest ones: two documents with enough matches share one
    of these.  Each document's longest list is merged first; of the others only
    lists whose documents are not connected yet.  Inside a list, matches are
    counted over all coordinates, pairs above the threshold are confirmed on full
    sets, and connected ones are skipped, so a group of many copies never becomes
    all its pairs.  A list longer than ``LIST_PART``
    is compared part against part, first each part with the list's smallest
    document, so that even the longest one is covered exactly in small tasks.
    The table of list members grows with the input, so no join broadcasts it.

    Returns per input row ``doc_id``, ``n_shingles``, ``component_id`` (smallest
    id reachable over links, itself included) and ``kept`` (it is the smallest).
    A-Z count as a-z.  Fewer words than ``shingle`` form one shingle.  A text
    that is null or has no words is linked with nothing, nor is a row without an
    id, which is kept.  Ids are integers; rows with one id count as one document.
    """
    texts = id_and_text(docs, id_col, text_col).withColumn("doc_id", F.col("doc_id").cast("long"))
    with Workspace(docs.sparkSession, "near-dedup") as work:
        signed = work.store(texts.mapInArrow(
            _sign(shingle), "doc_id long, n_shingles long, key_a long, key_b long, coordinates array<long>"))
        same = ["n_shingles", "key_a", "key_b"]
        groups = work.store(signed.where("n_shingles > 0 and doc_id is not null").groupBy(*same)
                            .agg(F.min("doc_id").alias("doc"), F.first("coordinates").alias("coordinates")))
        members = work.store(_postings(groups).withColumn("parts", F.ceil(F.col("length") / LIST_PART))
                             .withColumn("part", F.pmod(F.xxhash64("doc"), "parts")))
        listed = members.select(F.col("doc").alias("doc_id")).distinct()
        sets = work.store(texts.join(listed.hint("merge"), "doc_id", "left_semi")
                          .mapInArrow(_full_sets(shingle), "doc_id long, shingles binary, signature binary")
                          .withColumnRenamed("doc_id", "doc"))
        first = members.where("widest")
        cells = first.select(F.xxhash64("list", "part").alias("cell"), "doc").unionAll(
            first.where("parts > 1").select(F.xxhash64("list", "part").alias("cell"), F.col("least").alias("doc"))).distinct()
        links = work.store(_verified(cells, sets, percent))
        linked = connected_components(links, work)
        known = work.store(members.join(linked, F.col("doc") == F.col("node"), "left")
                           .withColumn("component", F.coalesce("component", "doc")).drop("node"))
        # Copies share many values: of lists with the same documents one is enough.
        same_docs = F.sum(F.xxhash64("doc").cast("decimal(38,0)")).alias("docs")
        divided = (known.groupBy("list").agg(F.min("component").alias("low"), F.max("component").alias("high"), same_docs)
                   .where("low < high").groupBy("docs", "low", "high").agg(F.min("list").alias("list")).select("list"))
        # Part i meets part j in the cell (i, j) with i <= j.
        meets = F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))
        cells = (known.join(divided.hint("merge"), "list", "left_semi").select("list", "doc", "part", meets.alias("other"))
                 .select(F.xxhash64("list", F.least("part", "other"), F.greatest("part", "other")).alias("cell"), "doc"))
        more = work.store(_verified(cells, sets, percent))
        linked = connected_components(links.unionAll(more), work)
        component = groups.join(linked, F.col("doc") == F.col("node"), "left").select(
            *same, F.coalesce("component", "doc").alias("component_id"))
        return work.keep(signed.join(component.hint("merge"), same, "left").select(
            "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))
