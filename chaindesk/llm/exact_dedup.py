"""Exact deduplication using Grace hashing.

Records are hash-partitioned into buckets by content, and each bucket streams through an open-addressing hash table.
The table compares full contents, so a hash collision cannot merge different texts. A bucket that overflows its table
is spilled to the shared directory and repartitioned with a different hash until every bucket fits.

The same table acts as a map-side combiner before the first shuffle. Each table therefore sends a text to its bucket
only once, however many duplicates it has, and each duplicate is reduced to a link to its representative record.
"""

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chaindesk.llm.tables import text_bytes
from chaindesk.llm.tasks import sort_partitions_by_id, map_rows
from chaindesk.operators.sizing import get_shuffle_partitions, prepare_for_skew_join
from chaindesk.sources.scratch import materialize

_ENTRY_OVERHEAD = 256


@dataclass(frozen=True)
class ExactDedupConfig:
    """Text comparison and memory settings for exact deduplication.

    Attributes:
        fold_case: lowercase ASCII letters before comparing texts.
        table_bytes: memory limit per hash table. A single text is always accepted, regardless of size.
        fanout: initial buckets per shuffle partition, and the growth factor for each subsequent level.
    """

    fold_case: bool = True
    table_bytes: int = 64 << 20
    fanout: int = 16

    def __post_init__(self) -> None:
        if self.fanout < 2:
            raise ValueError(
                "fanout must be at least 2, or a bucket would never shrink"
            )


class _Record(NamedTuple):
    """An intermediate row: *pending* (has ``content``), *finalized* (has a digest) or a *link* (has a ``leader``)."""

    doc_id: int
    content_hash: int
    keep_id: int | None = None
    group_size: int | None = None
    content: bytes | None = None
    text_sha256: str | None = None
    leader: int | None = None
    level: int | None = None


_RECORD_SCHEMA = (
    "doc_id bigint, content_hash bigint, keep_id bigint, group_size bigint, content binary, text_sha256 string, "
    "leader bigint, level int"
)


@dataclass
class DuplicateGroup:
    """Records with identical content, identified by the ``doc_id`` of the first one inserted into the table."""

    doc_id: int
    content_hash: int
    keep_id: int
    group_size: int
    content: bytes


class ContentHashTable:
    """Open-addressing hash table of groups keyed by content, with linear probing and a maximum load factor of 0.5."""

    def __init__(self) -> None:
        self.groups: list[DuplicateGroup] = []
        self.used_bytes = 0
        self._slots: list[DuplicateGroup | None] = [None] * 64

    def find(self, content_hash: int, content: bytes) -> DuplicateGroup | None:
        return self._slots[self._probe(content_hash, content)]

    def add(self, group: DuplicateGroup) -> None:
        self.groups.append(group)
        self.used_bytes += len(group.content) + _ENTRY_OVERHEAD
        to_insert = [group]
        if 2 * len(self.groups) > len(self._slots):
            self._slots, to_insert = [None] * (4 * len(self._slots)), self.groups
        for entry in to_insert:
            self._slots[self._probe(entry.content_hash, entry.content)] = entry

    def _probe(self, content_hash: int, content: bytes) -> int:
        """Return the slot that contains the content, or the empty slot where it should be inserted."""
        slot = content_hash % len(self._slots)
        while (entry := self._slots[slot]) and (
            entry.content_hash != content_hash or entry.content != content
        ):
            slot = (slot + 1) % len(self._slots)
        return slot


def exact_duplicates(
    docs: DataFrame, settings: ExactDedupConfig = ExactDedupConfig()
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the normalized text's ``text_sha256`` for each row.

    The largest id in each duplicate group is kept. Null and empty texts are treated as equal. Duplicate input rows
    each count towards ``group_size`` and produce duplicate output rows. Rows with a null id are dropped.
    """

    def combine(rows: Iterator[tuple]) -> Iterator[_Record]:
        normalized = (
            (doc_id, text.lower() if settings.fold_case else text)
            for doc_id, text in rows
        )
        records = (
            _Record(doc_id, xxhash.xxh3_64_intdigest(text) >> 1, doc_id, 1, text)
            for doc_id, text in normalized
        )
        return _deduplicate_records(records, settings.table_bytes, level=0)

    pending = map_rows(sort_partitions_by_id(text_bytes(docs)), combine, _RECORD_SCHEMA)
    spills = []
    while not spills or not pending.isEmpty():
        spills.append(
            materialize(_partition_and_probe(pending, settings, level=len(spills) + 1))
        )
        pending = spills[-1].filter(F.col("content").isNotNull())
    is_kept = (F.col("doc_id") == F.col("keep_id")).alias("kept")
    return _resolve_links(spills).select(
        "doc_id", "keep_id", "group_size", is_kept, "text_sha256"
    )


def _partition_and_probe(
    records: DataFrame, settings: ExactDedupConfig, level: int
) -> DataFrame:
    """Run one level of Grace hashing. Links are partitioned by id and pass through unchanged."""
    partition_hash = F.xxhash64(
        F.lit(level), "content", F.when(F.col("content").isNull(), F.col("doc_id"))
    )
    bucket = F.pmod(
        partition_hash,
        F.lit(min(get_shuffle_partitions(records) * settings.fanout**level, 1 << 62)),
    )
    bucketed = (
        records.select(bucket.alias("bucket"), "*")
        .repartition("bucket")
        .sortWithinPartitions("bucket")
    )
    return map_rows(
        bucketed,
        partial(_deduplicate_buckets, table_bytes=settings.table_bytes, level=level),
        _RECORD_SCHEMA,
    )


def _deduplicate_buckets(
    rows: Iterator[tuple], table_bytes: int, level: int
) -> Iterator[_Record]:
    for _, bucket in groupby(rows, itemgetter(0)):
        yield from _deduplicate_records(
            (_Record(*row[1:]) for row in bucket), table_bytes, level
        )


def _deduplicate_records(
    records: Iterable[_Record], table_bytes: int, level: int
) -> Iterator[_Record]:
    """Merge duplicates, finalizing them only if the whole bucket fits in one table. Level 0 has no buckets yet."""
    table = ContentHashTable()
    can_finalize = level > 0
    for record in records:
        if record.content is None:
            yield record
        elif group := table.find(record.content_hash, record.content):
            group.keep_id = max(group.keep_id, record.keep_id)
            group.group_size += record.group_size
            yield _Record(
                record.doc_id, record.content_hash, leader=group.doc_id, level=level
            )
        else:
            if table.groups and table.used_bytes + len(record.content) > table_bytes:
                yield from _flush_table(table, settled=False)
                table, can_finalize = ContentHashTable(), False
            table.add(
                DuplicateGroup(
                    record.doc_id,
                    record.content_hash,
                    record.keep_id,
                    record.group_size,
                    record.content,
                )
            )
    yield from _flush_table(table, can_finalize)


def _flush_table(table: ContentHashTable, settled: bool) -> Iterator[_Record]:
    for group in table.groups:
        payload = (
            {"text_sha256": hashlib.sha256(group.content).hexdigest()}
            if settled
            else {"content": group.content}
        )
        yield _Record(
            group.doc_id, group.content_hash, group.keep_id, group.group_size, **payload
        )


def _resolve_links(spills: list[DataFrame]) -> DataFrame:
    """Return the finalized records plus each link, resolved level by level to its finalized record's values."""

    def get_links(level: int) -> DataFrame:
        return (
            spills[max(0, level - 1)]
            .filter(F.col("level") == level)
            .select("doc_id", "content_hash", "leader")
        )

    join_keys = ["leader", "content_hash"]
    resolved = get_links(0)
    for level in range(1, len(spills) + 1):
        next_leaders = (
            get_links(level)
            .groupBy(F.col("doc_id").alias("leader"), "content_hash")
            .agg(F.min("leader").alias("to"))
        )
        updated = resolved.join(
            prepare_for_skew_join(next_leaders), join_keys, "left"
        ).withColumn("leader", F.coalesce("to", "leader"))
        resolved = updated.drop("to").unionByName(get_links(level))

    records = reduce(DataFrame.unionByName, spills)
    finalized = records.filter(F.col("text_sha256").isNotNull()).drop(
        "content", "leader", "level"
    )
    duplicates = resolved.join(
        finalized.withColumnRenamed("doc_id", "leader"), join_keys
    )
    return finalized.unionByName(duplicates.drop("leader"))
