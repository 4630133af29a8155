"""Documents linked by the Jaccard similarity of their word n-grams, through a token-group matrix.

Copies of one n-gram set collapse to a single set first. Sets that may have a partner are put
into small groups of similar ones, and a matrix says which n-grams occur in which group. A set
of the wanted similarity holds most of another set's rarest n-grams. Counting these in the matrix
bounds the overlap of a group's sets with every member of another group, and only
groups that reach the needed overlap are opened. There, the same bound over whole sets comes first.

Thousands of near copies fill many groups that all resemble each other. So each group is first
compared with itself and with one earlier group, which joins such copies into few components. After
that, groups that lie in the same component no longer meet in the matrix.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm import textbytes
from quarry.llm.components import connected_components
from quarry.llm.tables import free_shuffles, remove_folder, staged, staged_folder

GROUP_SETS = 256          # sets of a group at most
GROUP_TOKENS = 200_000    # n-grams of a group at most, unless one set has more
COMMON = 1 << 18          # n-grams whose counts are sent to the tasks at most; all others rank as rare
_SURVEY = 32              # one in so many documents is read to find common n-grams
_SIGN = (1 << 63)


def _sets(column: pa.Array, width: int) -> Iterator[tuple[int, np.ndarray]]:
    """Each text's distinct n-gram hashes, ascending; with its row."""
    data, offsets = textbytes.utf8(column)
    for first, last in textbytes.blocks(offsets):
        at = offsets[first:last + 1]
        words = textbytes.Words(data[at[0]:at[-1]], at - at[0])
        grams, gram_at = textbytes.shingles(words.hash, words.of_row, width)
        for k in range(last - first):
            own = np.sort(grams[gram_at[k]:gram_at[k + 1]])
            yield first + k, own[np.concatenate(([True], own[1:] != own[:-1]))] if len(own) else own


def spare(n: int, share: int) -> int:
    """How many n-grams of a set of n another set of the wanted similarity can lack."""
    return n - -(-share * n // 100)


def _rarest(own: np.ndarray, common: tuple[np.ndarray, np.ndarray], count: int) -> np.ndarray:
    """A set's `count` rarest n-grams. All sets are ranked alike: by how many sets hold an n-gram (0 if not in `common`), then by hash."""
    known, holders = common
    if count >= len(own) or not len(known):
        return own[:count]
    place = np.minimum(np.searchsorted(known, own), len(known) - 1)
    held = np.where(known[place] == own, holders[place], 0)
    return own[np.argsort(held, kind="stable")[:count]]


def asked(n: int, share: int) -> int:
    """How many of a set's rarest n-grams to look for elsewhere: a similar set lacks less than half of them."""
    return 0 if 100 * n < share * (n + 1) else min(n, 2 * spare(n, share) + 1)  # 0: no other set is that close


@lru_cache(1 << 16)
def needed(n: int, share: int) -> int:
    """How many of the n-grams that a set of n asks for also lie among those that any similar set asks for, at least.

    Of two sets' rarest n-grams, one list ends first in the common ranking. The other holds all of
    that list that both sets have, which is the list without what the other set can lack. A smaller
    set's list is shorter, so every possible size of the other set counts.
    """
    if not asked(n, share):
        return 0
    sizes = np.arange(-(-share * n // 100), 100 * n // share + 1)
    overlap = -(-share * (n + sizes) // (100 + share))
    others = np.minimum(sizes, 2 * (sizes - -(-share * sizes // 100)) + 1)
    return int(np.minimum(asked(n, share) - n + overlap, others - sizes + overlap).min())


def offered(n: int, share: int) -> int:
    """How many of its rarest n-grams a set must show, so that what a similar set asks for and this one has is among them."""
    return min(n, 2 * spare(100 * n // share, share) + 1 + spare(n, share))


def _longs(arrays: list[np.ndarray]) -> pa.Array:
    offsets = np.concatenate(([0], np.cumsum([len(a) for a in arrays]))).astype(np.int32)
    flat = np.concatenate(arrays) if arrays else np.zeros(0, np.uint64)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat.view(np.int64)))


def _most_held(counts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The COMMON n-grams of highest count from (`gram`, `n`), ascending, and their counts."""
    top = counts.orderBy(F.desc("n"), "gram").limit(COMMON).toPandas()
    grams, held = top["gram"].to_numpy(np.int64).view(np.uint64), top["n"].to_numpy(np.int64)
    order = np.argsort(grams)
    return grams[order], held[order]


def _common(rows: DataFrame, width: int) -> tuple[np.ndarray, np.ndarray]:
    """N-grams that many documents share. They only decide the ranking, so any estimate gives right results."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grams = [own for _, own in _sets(batch.column(1), width)]
            value, n = np.unique(np.concatenate([np.zeros(0, np.uint64), *grams]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(value.view(np.int64)), pa.array(n)], ["gram", "n"])

    few = rows.where(F.pmod(F.xxhash64("id"), F.lit(_SURVEY)) == 0).mapInArrow(count, "gram long, n long")
    return _most_held(few.groupBy("gram").agg(F.sum("n").alias("n")).where("n >= 4"))


def _profiles(rows: DataFrame, width: int, share: int, common) -> DataFrame:
    """Per document: size of its set, a 128-bit digest of the set, its rarest n-grams, and how many of them a similar set shows too."""
    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size, need = np.zeros(batch.num_rows, np.int64), np.zeros(batch.num_rows, np.int32)
            one, two, rare = np.zeros(batch.num_rows, np.uint64), np.zeros(batch.num_rows, np.uint64), []
            for row, own in _sets(batch.column(1), width):
                size[row], one[row], two[row] = len(own), own.sum(), textbytes.mix(own ^ np.uint64(_SIGN - 25)).sum()
                rare.append(_rarest(own, common.value, asked(len(own), share)))
                need[row] = needed(len(own), share)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(size), pa.array(one.view(np.int64)), pa.array(two.view(np.int64)),
                                              _longs(rare), pa.array(need)], ["id", "n", "one", "two", "rare", "need"])
    return rows.mapInArrow(profile, "id long, n long, one long, two long, rare array<long>, need int")


def _promising(profiles: DataFrame) -> DataFrame:
    """Sets that have enough of their rarest n-grams in common with other sets: `id`, the most and the least of these n-grams."""
    shared = staged(profiles.select("one", F.explode("rare").alias("gram")).groupBy("gram")
                    .agg(F.min("one").alias("least"), F.max("one").alias("most"), F.count("*").alias("holders"))
                    .where("least < most").select("gram", "holders"))
    free_shuffles(profiles.sparkSession)
    return (profiles.select("id", "need", F.explode("rare").alias("gram")).join(shared, "gram")
            .groupBy("id", "need").agg(F.count("*").alias("held"), F.max(F.struct("holders", "gram"))["gram"].alias("home"), F.min("gram").alias("near"))
            .where("held >= need").select("id", "home", "near"))


def _grams(rows: DataFrame, width: int) -> DataFrame:
    """The n-gram sets of the texts in (`id`, `text`)."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), _longs([own for _, own in _sets(batch.column(1), width)])], ["id", "grams"])
    return rows.select("id", "text").mapInArrow(read, "id long, grams array<long>")


def _ranked(sets: DataFrame, share: int, common) -> DataFrame:
    """What `_profiles` says of rarest n-grams, for distinct sets that are at hand."""
    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            flat, at = batch.column(1).values.to_numpy().view(np.uint64), batch.column(1).offsets.to_numpy()
            rare = [_rarest(flat[a:b], common.value, asked(b - a, share)) for a, b in zip(at[:-1], at[1:], strict=True)]
            need = [needed(int(n), share) for n in np.diff(at)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(0), _longs(rare), pa.array(need, pa.int32())], ["id", "one", "rare", "need"])
    return sets.select("id", "grams").mapInArrow(rank, "id long, one long, rare array<long>, need int")


def _groups(sets: DataFrame, share: int, common) -> DataFrame:
    """Groups of sets of one `home`, with like `near` side by side: ids, sizes, n-grams and the group's rows of the matrix."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, home, tokens = [], None, 0
        for batch in batches:
            grams = batch.column(2)
            flat, at = grams.values.to_numpy().view(np.uint64), grams.offsets.to_numpy()
            done = []
            for k, (doc, own_home) in enumerate(zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True)):
                own = flat[at[k]:at[k + 1]].copy()
                if held and (own_home != home or len(held) == GROUP_SETS or tokens + len(own) > GROUP_TOKENS):
                    done.append(held)
                    held, tokens = [], 0
                held.append((doc, own))
                home, tokens = own_home, tokens + len(own)
            yield _packed(done, common.value, share)
        yield _packed([held] if held else [], common.value, share)

    return (sets.repartitionByRange("home", "near", "id").sortWithinPartitions("home", "near", "id").select("id", "home", "grams")
            .mapInArrow(pack, "ids array<long>, sizes array<int>, grams array<long>, asks array<long>, offers array<long>, need int")
            .withColumn("group", F.col("ids")[0]))


def _packed(groups: list, common: tuple, share: int) -> pa.RecordBatch:
    ids = pa.array([[doc for doc, _ in g] for g in groups], pa.list_(pa.int64()))
    sizes = pa.array([[len(own) for _, own in g] for g in groups], pa.list_(pa.int32()))
    grams = _longs([np.concatenate([own for _, own in g]) for g in groups])
    rarest = lambda g, count: np.unique(np.concatenate([_rarest(own, common, count(len(own), share)) for _, own in g]))
    need = [min(asked(len(own), share) - spare(len(own), share) for _, own in g) for g in groups]
    return pa.RecordBatch.from_arrays([ids, sizes, grams, _longs([rarest(g, asked) for g in groups]), _longs([rarest(g, offered) for g in groups]),
                                       pa.array(need, pa.int32())], ["ids", "sizes", "grams", "asks", "offers", "need"])


def links_between(left: tuple, right: tuple, share: int) -> list[tuple[int, int]]:
    """Links that connect the sets of two groups just as all links of the wanted similarity do.

    A group is (ids, sizes, n-grams of all its sets in turn).
    """
    sides = []
    for (ids, sizes, grams), (_, _, other) in ((left, right), (right, left)):
        owner = np.repeat(np.arange(len(ids)), sizes)
        within = np.isin(grams, other)
        overlap = np.bincount(owner[within], minlength=len(ids))  # with the other group's union
        opened = 100 * overlap >= share * sizes.astype(np.int64)
        use = within & opened[owner]
        sides.append((ids, sizes, owner[use], grams[use]))
    tokens = np.intersect1d(sides[0][3], sides[1][3])
    shared = np.zeros((len(left[0]), len(right[0])), np.int64)
    for at in range(0, len(tokens), 4096):
        part, marks = tokens[at:at + 4096], []
        for ids, _, owner, grams in sides:
            place = np.minimum(np.searchsorted(part, grams), len(part) - 1)
            hit = part[place] == grams
            mark = np.zeros((len(ids), len(part)), np.float32)
            mark[owner[hit], place[hit]] = 1
            marks.append(mark)
        shared += (marks[0] @ marks[1].T).astype(np.int64)  # at most 4096 at a time, exact in 32-bit floats
    union = left[1].astype(np.int64)[:, None] + right[1] - shared
    linked = (100 * shared >= share * union) & (shared > 0)
    label = np.minimum.reduce([np.where(linked, right[0], np.iinfo(np.int64).max).min(1, initial=np.iinfo(np.int64).max), left[0]])
    while True:  # spread the smallest id over what hangs together
        far = np.minimum(np.where(linked, label[:, None], np.iinfo(np.int64).max).min(0, initial=np.iinfo(np.int64).max), right[0])
        near = np.minimum(np.where(linked, far, np.iinfo(np.int64).max).min(1, initial=np.iinfo(np.int64).max), label)
        if (near == label).all():
            break
        label = near
    ids, labels = np.concatenate((left[0], right[0])), np.concatenate((label, far))
    return [(int(a), int(b)) for a, b in zip(ids[ids != labels], labels[ids != labels], strict=True)]


def _earlier(groups: DataFrame) -> DataFrame:
    """For each group the one that shares most n-grams with it, of those that are the first to hold some n-gram."""
    first = groups.select("group", F.explode("offers").alias("gram")).groupBy("gram").agg(F.min("group").alias("right"))
    return (groups.select(F.col("group").alias("left"), "need", F.explode("asks").alias("gram")).join(first, "gram").where("left != right")
            .groupBy("left", "need", "right").agg(F.count("*").alias("held")).where("held >= need")
            .groupBy("left").agg(F.max_by("right", F.struct("held", "right")).alias("right")))


def _qualifying(groups: DataFrame, found: DataFrame) -> DataFrame:
    """Pairs of groups that share enough n-grams for a link, unless `found` has all their sets in one component already."""
    held = (groups.select("group", F.explode("ids").alias("id")).join(found, F.col("id") == F.col("node"), "left")
            .groupBy("group").agg(F.min(F.coalesce("component", "id")).alias("least"), F.max(F.coalesce("component", "id")).alias("most")))
    rows = groups.select("group", "need", "asks", "offers").join(held, "group")
    side = lambda name, *more: [F.col("group").alias(name), F.col("least").alias(f"{name}_least"), F.col("most").alias(f"{name}_most"), *more]
    offers = rows.select(*side("right", F.explode("offers").alias("gram")))
    open_grams = staged(offers.groupBy("gram").agg(F.count("*").alias("groups"), F.min("right_least").alias("least"), F.max("right_most").alias("most"))
                        .where("groups > 1 and least < most").select("gram"))
    asks = rows.select(*side("left", "need", F.explode("asks").alias("gram"))).join(open_grams, "gram")
    return (asks.join(offers, "gram").where("left < right and least(left_least, right_least) < greatest(left_most, right_most)")
            .groupBy("left", "right", "need").agg(F.count("*").alias("held")).where("held >= need").select("left", "right"))


def _open(groups: DataFrame, pairs: DataFrame, share: int) -> DataFrame:
    """Links between the sets of each pair of groups."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for row in range(batch.num_rows):
                sides = [tuple(batch.column(c + k)[row].values.to_numpy() for k in range(3)) for c in (0, 3)]
                found += links_between(*sides, share)
            yield pa.RecordBatch.from_arrays([pa.array([f[k] for f in found], pa.int64()) for k in (0, 1)], ["a", "b"])

    side = lambda name: groups.select(F.col("group").alias(name), *[F.col(c).alias(f"{name}_{c}") for c in ("ids", "sizes", "grams")])
    return pairs.join(side("left"), "left").join(side("right"), "right").drop("left", "right").mapInArrow(compare, "a long, b long")


def similar_documents(documents: DataFrame, key: str = "doc_id", text: str = "text", width: int = 5, share: int = 80) -> DataFrame:
    """Group documents whose sets of `width`-word n-grams have a Jaccard similarity of `share` percent or more.

    Returns `key`, `n_shingles` (the set's size) and `component_id`, the smallest key
    reachable over links, itself included. A text of fewer than `width` words counts as one
    n-gram; null, empty and blank texts have none and link with nothing. Keys
    must be unique, non-null integers. Every link counts: nothing is sampled or capped.
    """
    spark = documents.sparkSession
    rows = documents.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    common = spark.sparkContext.broadcast(_common(rows, width))
    profiles = staged(_profiles(rows, width, share, common))
    digest = ["n", "one", "two"]
    classes = staged(profiles.where("n > 0").groupBy(*digest).agg(F.min("id").alias("first"), F.count("*").alias("copies")))

    likely = staged(_promising(profiles).join(classes.select(F.col("first").alias("id")), "id", "left_semi").select("id"))
    free_shuffles(spark)
    sets, first_sets = staged_folder(_grams(rows.join(likely, "id"), width))
    # The survey misses n-grams of middling frequency. Among the few sets left, all are counted, and the test is made again.
    held = sets.select(F.explode("grams").alias("gram")).groupBy("gram").agg(F.count("*").alias("n")).where("n > 2")
    common = spark.sparkContext.broadcast(_most_held(held))
    ranked, ranks = staged_folder(_ranked(sets, share, common))
    sets, last_sets = staged_folder(sets.join(staged(_promising(ranked)), "id"))
    for folder in (first_sets, ranks):
        remove_folder(spark, folder)
    groups = staged(_groups(sets, share, common))
    remove_folder(spark, last_sets)
    free_shuffles(spark)
    pairs = groups.where(F.size("ids") > 1).select(F.col("group").alias("left"), F.col("group").alias("right")).union(_earlier(groups))
    found = staged(connected_components(staged(_open(groups, pairs, share))))
    found = connected_components(found.union(staged(_open(groups, _qualifying(groups, found), share))))

    named = classes.join(found, F.col("first") == F.col("node"), "left").select(*digest, F.coalesce("component", "first").alias("component"))
    return (profiles.drop("rare", "need").join(staged(named), digest, "left")
            .select(F.col("id").alias(key), F.col("n").alias("n_shingles"), F.coalesce("component", "id").alias("component_id")))


def _numbered(documents: DataFrame, name: str) -> DataFrame:
    """The documents with a number for each row that stays the same whenever they are read again.

    It consists of the row's file and its place there, so a stored table needs no copy; anything else is stored first.
    """
    if documents._jdf.queryExecution().analyzed().getClass().getSimpleName() != "LogicalRelation":
        documents = staged(documents)
    placed = documents.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_place"))
    files = staged(placed.select("_file").distinct().withColumn("_nth", F.row_number().over(Window.orderBy("_file")).cast("long")))  # one row per file
    return placed.join(files, "_file").select(*documents.columns, F.shiftleft("_nth", 40).bitwiseOR(F.col("_place")).alias(name))


def one_of_each(documents: DataFrame, key: str = "doc_id") -> DataFrame:
    """One document of each group of similar ones: that with the smallest key.

    Keys may be null or repeat: rows are told apart by a number of their own. A null key comes after all others.
    """
    rows = _numbered(documents, "_row")
    groups = similar_documents(rows, "_row").join(rows.select("_row", F.col(key).alias("_key")), "_row")
    kept = groups.groupBy("component_id").agg(F.min(F.struct(F.col("_key").isNull(), "_key", "_row"))["_row"].alias("_row"))
    return rows.join(kept, "_row", "left_semi").select(*documents.columns)
