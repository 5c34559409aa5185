"""Groups of similar texts: an exact join of shingle sets by Jaccard similarity.

Two texts link when their sets of word shingles have a Jaccard similarity of at
least ``percent`` hundredths. Candidates come from PartEnum signatures. Sets are
put in bands of size [2^j, 2^(j+1)); within a band the domain of shingles is cut
into equal ranges of the hash, and each non-empty range of a set gives one
signature, the hash of the set's shingles in it. A set of s shingles differs from any
partner in at most k = s * (100 - percent) / percent shingles, so at most k of
its ranges differ, and among its first k + t ranges the two share t signatures at
least. This bound is checked set by set; a set with too few non-empty ranges also
gives signatures of single shingles. No link can be missed.

Sets that share t signatures with other sets form families, which are compared
exactly. Families too large for one task are cut into blocks, and each pair of
blocks is a task of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arboretum.llm.components import connected_components
from arboretum.llm.words import mix, shingle_sets
from arboretum.llm.workers import prepare

PERCENT = 75
# Shingles of a family that one task compares; larger families are cut into blocks.
BLOCK_SHINGLES = 8_000_000
# Shingles of candidates that are intersected with a set in one step, which bounds the memory it takes.
COMPARED_AT_ONCE = 1_000_000
# Bands whose sets are smaller than this take every shingle as a range of its own.
SMALL = 64
_BAND_BITS = np.uint64(63)


def most_different(size: int, percent: int) -> int:
    """The most shingles in which a set of this size differs from a partner it links with."""
    return size * (100 - percent) // percent


def least_shared(band: int) -> int:
    """Signatures that two linked sets of a band share at least."""
    return max(1, (1 << band) // 16)


def _signatures(hashes: np.ndarray, band: int, fine: bool, take: int) -> tuple[np.ndarray, int]:
    """Signatures of a set's first ``take`` non-empty ranges, and how many ranges it has."""
    if fine:
        parts = hashes
        firsts = np.arange(len(hashes))
    else:
        parts = ((hashes >> np.uint64(32)) << np.uint64(band)) >> np.uint64(32)
        firsts = np.concatenate([[0], np.flatnonzero(parts[1:] != parts[:-1]) + 1])
    end = firsts[take] if take < len(firsts) else len(hashes)
    used = firsts[:take]
    sums = np.add.reduceat(mix(hashes[:end]), used)
    tags = mix(parts[used] * np.uint64(2) + np.uint64(fine))
    return (mix(sums ^ tags) & ~_BAND_BITS) | np.uint64(band), len(firsts)


def set_signatures(hashes: np.ndarray, percent: int = PERCENT) -> np.ndarray:
    """All signatures of one set of sorted distinct shingle hashes; their low 6 bits hold the band."""
    size = len(hashes)
    if not size:
        return np.empty(0, np.uint64)
    own = size.bit_length() - 1
    bands = range(own, (size * 100 // percent).bit_length())  # up to the band of its largest partner
    found = []
    for band in bands:
        take = most_different(size, percent) + least_shared(band)
        fine = (1 << band) < SMALL
        signatures, ranges = _signatures(hashes, band, fine, take)
        found.append(signatures)
        if not fine and ranges < take:
            found.append(_signatures(hashes, band, True, take)[0])
    return np.concatenate(found)


def set_identity(hashes: np.ndarray) -> int:
    """One 64-bit value for a whole set, the same for equal sets."""
    return int(mix(np.array([mix(hashes).sum(dtype=np.uint64) + np.uint64(len(hashes))], np.uint64)).view(np.int64)[0])


def _batches(rows: Iterator[dict[str, list[np.ndarray]]]) -> Iterator[pa.RecordBatch]:
    """Arrow batches of about a hundred thousand rows from small column pieces."""
    held: dict[str, list[np.ndarray]] = {}
    n = 0
    for row in rows:
        for name, piece in row.items():
            held.setdefault(name, []).append(piece)
        n += len(piece)
        if n >= 100_000:
            yield pa.RecordBatch.from_pydict({k: np.concatenate(v) for k, v in held.items()})
            held, n = {}, 0
    if n:
        yield pa.RecordBatch.from_pydict({k: np.concatenate(v) for k, v in held.items()})


def text_set(text: Column) -> Column:
    """n_shingles and set_id of a text as a struct; set_id is NULL for a text without words."""

    @F.arrow_udf("struct<n_shingles:bigint,set_id:bigint>")
    def describe(texts: pa.Array) -> pa.Array:
        sets = [(len(s), set_identity(s) if len(s) else None) for s in shingle_sets(texts)]
        return pa.StructArray.from_arrays([pa.array([n for n, _ in sets], pa.int64()), pa.array([i for _, i in sets], pa.int64())], ["n_shingles", "set_id"])

    return describe(text)


def _signature_rows(docs: DataFrame, percent: int) -> DataFrame:
    def rows(batches):
        def pieces():
            for batch in batches:
                for s in shingle_sets(batch.column(0)):
                    if len(s):
                        signatures = set_signatures(s, percent)
                        yield {"signature": signatures.view(np.int64), "set_id": np.full(len(signatures), set_identity(s))}
        yield from _batches(pieces())

    return docs.select("text").mapInArrow(rows, "signature bigint, set_id bigint")


def shared_signatures(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """The (signature, set_id) rows through which sets may link; equal sets count once.

    Sorting puts the holders of a signature side by side, so one pass finds
    those with another holder, however many there are.
    """
    spot = Window.partitionBy("signature").orderBy("set_id")
    alone = (_signature_rows(docs, percent)
             .withColumn("before", F.lag("set_id").over(spot)).where("before is null or before <> set_id"))
    shared = (alone.select("signature", "set_id", F.lag("set_id").over(spot).alias("before"), F.lead("set_id").over(spot).alias("after"))
              .where("before is not null or after is not null").select("signature", "set_id").checkpoint())
    band = F.col("signature").bitwiseAND(63)
    need = F.greatest(F.lit(1), F.floor(F.pow(F.lit(2.0), band - 4))).cast("int")
    holders = shared.groupBy("signature").agg(F.count("*").alias("holders"))
    # A link needs `need` shared signatures, so each side can do without its
    # (need - 1) / 2 most common ones: those of passages that unlike texts share.
    order = Window.partitionBy("set_id", "band").orderBy(F.desc("holders"), "signature")
    every = Window.partitionBy("set_id", "band")
    return (shared.join(holders, "signature").withColumn("band", band)
            .withColumn("shares", F.count("*").over(every)).withColumn("place", F.row_number().over(order))
            .where((F.col("shares") >= need) & (F.col("place") > F.floor((need - 1) / 2)))
            .select("signature", "set_id"))


def linked_labels(sets: list[np.ndarray], percent: int = PERCENT) -> np.ndarray:
    """For each set the index of a set that stands for its connected group.

    Only pairs that share one of the first k + 1 shingles of a set, rarest
    first, can link; shingles that no other set has bound the overlap from
    above. What is left is intersected exactly. A shingle whose holders have all come
    together is not looked up again, so a large group of near copies costs little more than its size.
    """
    sizes = np.array([len(s) for s in sets])
    values, codes = np.unique(np.concatenate(sets), return_inverse=True)
    held = np.bincount(codes, minlength=len(values))
    starts = np.concatenate([[0], np.cumsum(sizes)])
    owner = np.repeat(np.arange(len(sets)), sizes)
    by_code = np.argsort(codes, kind="stable")
    postings = np.concatenate([[0], np.cumsum(held)])
    common = np.add.reduceat((held > 1)[codes], starts[:-1])  # shingles that some other set has too
    labels = np.arange(len(sets))
    members = {i: [i] for i in range(len(sets))}
    mark = np.zeros(len(values), bool)
    joined = np.zeros(len(values), bool)  # shingles whose holders are all in one group by now
    for i in np.argsort(-common / sizes, kind="stable"):
        own = codes[starts[i]:starts[i + 1]]
        rare = own[np.argsort(held[own], kind="stable")[:most_different(len(own), percent) + 1]]
        near = []
        for c in rare[(held[rare] > 1) & ~joined[rare]]:
            holders = owner[by_code[postings[c]:postings[c + 1]]]
            near.append(holders[labels[holders] != labels[i]])
            joined[c] = not len(near[-1])
        if not sum(map(len, near)):
            continue
        near = np.unique(np.concatenate(near))
        near = near[(100 + percent) * np.minimum(common[near], common[i]) >= percent * (sizes[near] + sizes[i])]
        mark[own] = True
        for part in np.array_split(near, 1 + int(sizes[near].sum()) // COMPARED_AT_ONCE):
            part = part[labels[part] != labels[i]]
            ends = np.cumsum(sizes[part])
            at = np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts[part] - ends + sizes[part], sizes[part])
            both = np.add.reduceat(mark[codes[at]].astype(np.int64), ends - sizes[part]) if len(part) else ends
            for j in part[100 * both >= percent * (sizes[part] + sizes[i] - both)]:
                if labels[j] != labels[i]:
                    a, b = sorted((labels[i], labels[j]), key=lambda x: -len(members[x]))
                    labels[members[b]] = a
                    members[a] += members.pop(b)
        mark[own] = False
    return labels


def _family_links(docs: DataFrame, families: DataFrame, percent: int, block_shingles: int) -> DataFrame:
    """Links (a, b) between set ids that span every connected group within the families."""
    def sets(batches):
        def pieces():
            for batch in batches:
                for s in shingle_sets(batch.column(0)):
                    if len(s):
                        yield {"set_id": np.array([set_identity(s)]), "hashes": np.array([s.tobytes()], object)}
        yield from _batches(pieces())

    size = families.groupBy("family").agg(F.ceil(F.sum("n_shingles") / block_shingles).alias("blocks"))
    tasks = (families.join(size, "family")
             .withColumn("block", F.pmod(F.xxhash64("set_id"), "blocks"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .where("blocks = 1 or block <> other")
             .select("set_id", "family", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j")))
    kind = "set_id bigint, hashes binary"
    rows = docs.join(families.select("doc_id"), "doc_id", "left_semi").select("text").mapInArrow(sets, kind)
    # Texts without an id can't be chosen by it; each different one of them is compared once.
    unnamed = docs.where("doc_id is null").select("text").mapInArrow(sets, kind).dropDuplicates(["set_id"])
    rows = rows.union(unnamed).join(tasks, "set_id")

    def link(group: pd.DataFrame) -> pd.DataFrame:
        group = group.drop_duplicates("set_id")
        ids = group["set_id"].to_numpy()
        labels = linked_labels([np.frombuffer(h, np.uint64) for h in group["hashes"]], percent)
        return pd.DataFrame({"a": ids, "b": ids[labels]})

    return rows.groupBy("family", "i", "j").applyInPandas(link, "a bigint, b bigint").where("a <> b")


def similar_groups(docs: DataFrame, percent: int = PERCENT, id_col: str = "doc_id", text_col: str = "text",
                   block_shingles: int = BLOCK_SHINGLES) -> DataFrame:
    """Every row's id, n_shingles and component_id: the smallest id its text is linked to.

    Links are followed from text to text. Equal texts are in one component.
    A NULL or empty text, or one without words, is linked with nothing and keeps
    its own id; so does every text of an empty or one-row table. Other columns
    are ignored. A row with a NULL id keeps a NULL id and takes its group's
    component, or NULL if no row of the group has an id; rows that repeat an id
    are judged each by its own text.
    """
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return text_groups(docs, percent, block_shingles).select(F.col("doc_id").alias(id_col), "n_shingles", "component_id")


def text_groups(docs: DataFrame, percent: int = PERCENT, block_shingles: int = BLOCK_SHINGLES) -> DataFrame:
    """similar_groups of doc_id and text, with the set_id that tells apart the texts of a repeated id."""
    prepare(docs.sparkSession)
    docs = docs.select("doc_id", "text")
    rows = docs.select("doc_id", text_set(F.col("text")).alias("own")).select("doc_id", "own.*").checkpoint()
    one_each = rows.where("set_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("doc_id"), F.max("n_shingles").alias("n_shingles"))
    shared = shared_signatures(docs, percent).checkpoint()
    star = shared.join(shared.groupBy("signature").agg(F.min("set_id").alias("b")), "signature")
    families = connected_components(star.select(F.col("set_id").alias("a"), "b").where("a <> b"))
    families = families.select(F.col("node").alias("set_id"), F.col("component").alias("family")).join(one_each, "set_id").checkpoint()
    links = _family_links(docs, families, percent, block_shingles).checkpoint()
    groups = connected_components(links).select(F.col("node").alias("set_id"), "component")
    named = one_each.join(groups, "set_id", "left").select("set_id", "doc_id", F.coalesce("component", "set_id").alias("component"))
    smallest = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = named.join(smallest, "component").select("set_id", "component_id")
    return rows.join(named, "set_id", "left").select(
        "doc_id", "set_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
