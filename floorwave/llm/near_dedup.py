"""Near-duplicate classes from DartMinHash signatures, banding and exact verification.

A text is the bag of its word shingles, in lower case and weighted by their counts. Two texts are linked
if their weighted Jaccard similarity reaches the threshold, and a class is a connected set of links.

1. Exact copies collapse into one node.
2. Nodes that share a band of their signatures are suspects. Each bucket names its best-connected member
   as its hub, and all buckets of one hub are one group, so a family of copies is not handled once per band.
3. Every member is compared with its hubs. That is linear work, and settles most groups.
4. In the other groups, members with too many shingles of their own to resemble any other are left out.
5. Members outside a group's largest class are compared with ever more scouts, drawn from the group at
   random. One link lets a member join, so few are left of a huge family that lies around the threshold.
6. Each member that is still outside is compared with all members.

Comparisons run in tiles of a bounded size that return only spanning links. No bucket is capped, no pair
that shares a band is lost, and no link rests on an estimate.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    greatest,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sha2,
    struct,
    substring,
    unhex,
    zeroifnull,
)

from floorwave.algorithms.components import connected_components
from floorwave.llm.dart_minhash import compute_band_keys
from floorwave.llm.frames import group_batches_by_key, uniform, unwrap_rows, wrap_rows
from floorwave.llm.texts import Bags, Characters, Words, map_texts, iter_text_blocks
from floorwave.runtime import (
    Stage,
    join_hot,
    alias_columns,
    get_partition_count,
    scratch,
    spread,
    stage_table,
)

# A tile is two blocks of texts. A text longer than this counts for several.
_TEXT_BYTES = 4096
_COLUMN_BATCH_SIZE = 2048

# Each pass draws so many times more scouts than the one before, until that would be the whole group.
_SCOUT_GROWTH = 8


@dataclass(frozen=True)
class SimilarityConfig:
    """What counts as a near copy, and how it is looked for.

    A pair of similarity ``s`` shares no band with probability ``(1 - s**rows) ** bands``: by default three
    in a million at the threshold, and far less above it. ``block_texts`` bounds a task's memory and changes
    no result.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 32
    rows: int = 5
    block_texts: int = 512

    def bags(self, texts: list[str]) -> Bags:
        """The weighted shingles of each text."""
        return Words.of(Characters.of(texts)).shingles(self.shingle_words)

    def tokens(self, texts: list[str]) -> list[np.ndarray]:
        """Each text as a plain set whose Jaccard similarities are the weighted ones of its bag."""
        owners, tokens = self.bags(texts).occurrences()
        return np.split(
            tokens.view(np.int64), np.searchsorted(owners, np.arange(1, len(texts)))
        )

    def is_met[Amount](self, shared: Amount, union: Amount) -> Amount:
        """Whether an overlap reaches the threshold, for arrays and for columns."""
        return (shared > 0) & (shared >= (self.threshold - 1e-12) * union)


def cluster_near_duplicates(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Every row with ``class_id``, the least ``doc_id`` of its class, and ``class_size``, the rows in it.

    A text with fewer words than a shingle is one shingle. A text without words is linked only to its exact
    copies, null counting as empty. Repeated rows are copies, and a class without any id has a null one.
    """
    classes = _cluster_texts(docs, likeness)
    rows = wrap_rows(docs, digest=_text_digest()).join(classes, "digest")
    return unwrap_rows(
        rows, docs, class_id=col("class_id"), class_size=col("class_size")
    )


def drop_near_duplicates(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """One row of each class of :func:`near_duplicate_classes`: that of the least id, then of the least digest.

    Of rows that are equal in id and text, any one stays.
    """
    keepers = (
        _cluster_texts(docs, likeness)
        .where("leads")
        .select(struct("digest", "class_id").alias("key"))
    )
    rows = wrap_rows(
        docs, key=struct(*alias_columns(digest=_text_digest(), class_id="doc_id"))
    ).dropDuplicates(["key"])
    return unwrap_rows(rows.join(keepers, "key", "left_semi"), docs)


def _text_digest() -> Column:
    return substring(unhex(sha2(coalesce("text", lit("")), 256)), 1, 16)


def _cluster_texts(docs: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Each distinct text's ``digest``, ``class_id`` and ``class_size``, and whether it ``leads`` its class."""
    with scratch() as keep:
        texts = keep(_deduplicate_texts(docs, likeness))
        labelled = _assign_components(
            texts,
            _find_components(
                keep(_join_text(_find_candidates(texts), docs)), likeness, keep
            ),
        )
        classes = labelled.groupBy("component").agg(
            *alias_columns(
                leader="min(struct(first_id IS NULL, first_id, digest))",
                class_size="sum(copies)",
            )
        )
        columns = alias_columns(
            class_id="leader.first_id", leads="digest = leader.digest"
        )
        return stage_table(
            join_hot(labelled, classes, ["component"]).select(
                "digest", "class_size", *columns
            )
        )


def _find_components(
    suspects: DataFrame, likeness: SimilarityConfig, keep: Stage
) -> DataFrame:
    """Each linked suspect's ``component``, just as if all pairs within each group had been compared."""
    members = suspects.select(explode("hubs").alias("hub"), "node", "size", "bytes")
    near_hubs = keep(
        _find_similarity_links(
            members.withColumn("active", col("node") == col("hub")), suspects, likeness
        )
    )
    components = keep(connected_components(near_hubs))
    unsettled = keep(_find_unresolved_members(members.where("node != hub"), components))
    hopeful = keep(_prune_dissimilar_members(unsettled, suspects, likeness))

    def merged(known: DataFrame, compared: DataFrame) -> DataFrame:
        links = keep(_find_similarity_links(compared, suspects, likeness))
        return (
            known if links.isEmpty() else keep(connected_components(links.union(known)))
        )

    scouts = likeness.block_texts
    while not (
        large := hopeful.where(col("group_size") > _SCOUT_GROWTH * scouts)
    ).isEmpty():
        is_scout = uniform("node", lit(scouts)) * col("group_size") < scouts
        components = merged(
            components,
            large.where(col("active") | is_scout).withColumn("active", is_scout),
        )
        hopeful = keep(_find_unresolved_members(hopeful, components))
        scouts = _SCOUT_GROWTH * scouts
    return merged(components, hopeful)


def _deduplicate_texts(docs: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    def sketch(texts: list[str]) -> list[tuple]:
        bags = likeness.bags(texts)
        return list(
            zip(
                bags.totals().astype(np.int64),
                compute_band_keys(bags, likeness.bands, likeness.rows),
            )
        )

    columns = alias_columns(
        digest=_text_digest(),
        sketch=map_texts(sketch, "size bigint, buckets array<bigint>"),
    )
    return (
        docs.select("doc_id", zeroifnull(octet_length("text")).alias("bytes"), *columns)
        .groupBy("digest", "bytes")
        .agg(
            *alias_columns(
                first_id="min(doc_id)", copies="count(*)", sketch="any_value(sketch)"
            )
        )
        .select(
            monotonically_increasing_id().alias("node"),
            "digest",
            "bytes",
            "first_id",
            "copies",
            "sketch.*",
        )
    )


def _find_candidates(texts: DataFrame) -> DataFrame:
    """The texts that share a bucket, each with the ``hubs`` of its buckets."""
    entries = texts.select("node", explode("buckets").alias("bucket"))
    crowded = entries.groupBy("bucket").count().where("count > 1")
    company = join_hot(entries, crowded, ["bucket"]).groupBy("node")
    shared = company.agg(
        *alias_columns(company="sum(count)", buckets="collect_list(bucket)")
    )
    shared = shared.select("node", "company", explode("buckets").alias("bucket"))
    hubs = shared.groupBy("bucket").agg(
        *alias_columns(hub="max(struct(company, node)).node")
    )
    suspects = (
        join_hot(shared, hubs, ["bucket"])
        .groupBy("node")
        .agg(*alias_columns(hubs="collect_set(hub)"))
    )
    return suspects.join(texts.drop("buckets", "copies"), "node")


def _join_text(suspects: DataFrame, docs: DataFrame) -> DataFrame:
    """Fetch each suspect's text from its first row; joining by id as well spreads a text's other copies."""
    text = make_valid_utf8(coalesce("text", lit("")))
    rows = docs.select(
        struct(*alias_columns(digest=_text_digest(), first_id="doc_id")).alias("key"),
        text.alias("text"),
    )
    wanted = suspects.where("size > 0").withColumn("key", struct("digest", "first_id"))
    return (
        rows.join(wanted, "key")
        .select("node", "hubs", "size", "bytes", "text")
        .dropDuplicates(["node"])
    )


def _assign_components(nodes: DataFrame, components: DataFrame) -> DataFrame:
    return nodes.join(components, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )


def _find_unresolved_members(members: DataFrame, components: DataFrame) -> DataFrame:
    """The members of groups that span several classes; those outside the group's largest class are ``active``."""
    labelled = _assign_components(
        members.select("hub", "node", "size", "bytes"), components
    )
    parts = labelled.groupBy("hub", "component").agg(
        *alias_columns(count="count(*)", smallest="min(size)")
    )
    sizes = alias_columns(
        smallest="min(smallest)", group_size="sum(count)", parts="count(*)"
    )
    groups = parts.groupBy("hub").agg(
        *alias_columns(main="max(struct(count, component)).component"), *sizes
    )
    joined = join_hot(labelled, groups.where("parts > 1"), ["hub"])
    return joined.withColumn("active", col("component") != col("main")).drop(
        "component", "main", "parts"
    )


def _prune_dissimilar_members(
    members: DataFrame, suspects: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Leave out members that provably resemble none of their group, such as those that only share boilerplate.

    A member overlaps another in at most the shingles that any other member has too, and the other is at
    least as large as the smallest of the group.
    """
    texts = spread(suspects.select("node", "text"), "node").join(
        members.select("node"), "node", "left_semi"
    )
    tokens = texts.select(
        "node", explode(map_texts(likeness.tokens, "array<bigint>")).alias("token")
    )
    holders = tokens.groupBy("token").agg(
        *alias_columns(node="min(node)", last="max(node)")
    )
    own = (
        holders.where("node = last").groupBy("node").agg(*alias_columns(own="count(*)"))
    )
    shared = col("size") - zeroifnull("own")
    union = zeroifnull("own") + greatest(shared, "smallest")
    return members.join(own, "node", "left").where(likeness.is_met(shared, union))


def _find_similarity_links(
    members: DataFrame, suspects: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Links that connect each ``active`` member with all members of its group that it resembles."""

    def link_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        links = []
        for _, pieces in group_batches_by_key(batches, "hub", "tile"):
            links += _find_spanning_links(pa.Table.from_batches(list(pieces)), likeness)
            if len(links) >= 10_000:
                yield _links_to_record_batch(links)
                links = []
        yield _links_to_record_batch(links)

    tiles = _tiles(members, likeness.block_texts).join(
        suspects.select("node", "text"), "node"
    )
    # A group's tiles go to consecutive tasks, which spreads a large one more evenly than hashing would.
    tasks = get_partition_count(members.sparkSession)
    dealt = tiles.repartitionById(
        tasks, pmod(F.hash("hub") + col("tile"), tasks).cast("int")
    )
    return dealt.sortWithinPartitions("hub", "tile").mapInArrow(
        link_tiles, "node bigint, other bigint"
    )


def _tiles(members: DataFrame, block_texts: int) -> DataFrame:
    """Cut each group into blocks, the active ones first, and pair every active block with each later one.

    Blocks are up to eight times smaller where full ones would leave tasks without work.
    """
    task_share = members.count() // get_partition_count(members.sparkSession) + 1
    room = np.clip(task_share, block_texts // 8, block_texts)
    # Loads are whole numbers, so that a retried task cannot round a group into another number of blocks.
    load = f"least(bytes div {_TEXT_BYTES} + 1, {room})"
    active, other = (
        f"ceil(sum(if({kind}, {load}, 0)) / {room})"
        for kind in ("active", "NOT active")
    )
    sizes = members.groupBy("hub").agg(
        *alias_columns(active_blocks=active, other_blocks=other)
    )
    block = "if(active, pmod(xxhash64(node), active_blocks), active_blocks + pmod(xxhash64(node), other_blocks))"
    blocks = "greatest(active_blocks + other_blocks, 2)"
    partners = f"explode(sequence(0, if(active, {blocks}, active_blocks) - 1))"
    return (
        join_hot(members, sizes.where("active_blocks > 0"), ["hub"])
        .select(
            "hub",
            "node",
            "active",
            *alias_columns(blocks=blocks, block=block, partner=partners),
        )
        .where("block != partner")
        .select(
            "*",
            *alias_columns(
                low="least(block, partner)", high="greatest(block, partner)"
            ),
        )
        .select(
            "hub",
            "node",
            "active",
            *alias_columns(tile="low * (2 * blocks - low - 3) div 2 + high"),
        )
    )


def _find_spanning_links(
    tile: pa.Table, likeness: SimilarityConfig
) -> list[tuple[int, int]]:
    sets = [
        tokens
        for block in iter_text_blocks(tile["text"])
        for tokens in likeness.tokens(block)
    ]
    sizes = np.array([len(tokens) for tokens in sets])
    active = np.flatnonzero(tile["active"].to_numpy())
    shared = _count_overlaps(sets, active)
    labels, links = tile["node"].to_numpy().copy(), []
    for row, similar in zip(
        active, likeness.is_met(shared, sizes[active, None] + sizes - shared)
    ):
        if joined := set(labels[similar].tolist()) - {labels[row]}:
            links += [(label, labels[row]) for label in joined]
            labels[np.isin(labels, list(joined))] = labels[row]
    return links


def _count_overlaps(sets: list[np.ndarray], active: np.ndarray) -> np.ndarray:
    """How many tokens each active set shares with every other set, as products of 0-1 matrices."""
    tokens = np.concatenate(sets)
    order = np.argsort(tokens)
    tokens = tokens[order]
    owners = np.repeat(np.arange(len(sets)), [len(one) for one in sets])[order]
    as_before = np.concatenate([[False], tokens[1:] == tokens[:-1], [False]])
    is_shared = as_before[:-1] | as_before[1:]
    owners = owners[is_shared]
    columns = np.cumsum(~as_before[:-1][is_shared]) - 1

    overlaps = np.zeros((len(active), len(sets)))
    width = columns.max(initial=-1) + 1
    for first in range(0, width, _COLUMN_BATCH_SIZE):
        part = slice(*np.searchsorted(columns, [first, first + _COLUMN_BATCH_SIZE]))
        holds = np.zeros(
            (len(sets), min(_COLUMN_BATCH_SIZE, width - first)), np.float32
        )
        holds[owners[part], columns[part] - first] = 1
        overlaps += holds[active] @ holds.T
    return overlaps


def _links_to_record_batch(links: list[tuple[int, int]]) -> pa.RecordBatch:
    return pa.record_batch(
        list(np.array(links, np.int64).reshape(-1, 2).T), names=["node", "other"]
    )
