"""Sort the suffixes of a sharded text with the difference-cover algorithm, DC3, across a cluster.

The steps are those of Kärkkäinen, Sanders and Burkhardt, "Linear Work Suffix Array Construction"
(2006): sort the triples at positions 1 and 2 modulo 3, recurse on their names, and merge in the
remaining suffixes. Each sort is a sample sort over all shards, as in Kulla and Sanders, "Scalable
Parallel Suffix Array Construction" (2007).

Suffixes are ordered by their first ``depth`` symbols only. The depth is divided by three at each
recursion level, so the number of shuffles does not depend on the size of the text.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Callable, Generator, Iterator, Sequence
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from salesmart.llm import corpus, parcels
from salesmart.llm.words import GOLDEN_RATIO_64

# Maps a shard's arrays to a mask of the positions to sort, and their sort records.
_RecordBuilder = Callable[..., tuple[np.ndarray, np.ndarray]]
# Maps n records to ranks below n. Equal records get equal ranks.
_RankFunction = Callable[[np.ndarray], np.ndarray]

_SHARD_SCHEMA = "shard long, values binary"
# A request carries a payload (``parcel``) from a ``sender`` to a destination (``stop``), and the
# response returns along the same route. A sender's routing state (its deduplication mapping and each
# record's source) is stored under a negative ``stop`` until the responses for that ``hop`` arrive.
_MESSAGE_SCHEMA = "stop long, sender long, hop int, parcel binary"
# Base case: prefixes this short are no wider than merge records, so they are sorted directly.
_BASE_DEPTH = 7
_SAMPLES_PER_RANGE, _MOST_RANGES = 32, 2**16


def compute_suffix_ranks(
    shards: DataFrame,
    depth: int,
    num_symbols: int,
    symbol_bits: int,
    range_records: int = 2**19,
) -> DataFrame:
    """Rank every position of every shard by the ``depth`` symbols that start there.

    Input and output have a ``shard`` number and a packed array of ``values``, one per position.
    There are about ``num_symbols`` positions in total, each with a value of ``symbol_bits`` bits.
    The value 0 separates texts: a position with a separator in its next ``depth`` symbols gets rank
    0. Other ranks are positive, equal for equal prefixes, and odd if an adjacent suffix has the same
    prefix. A task sorts about ``range_records`` records at a time.
    """
    spark = shards.sparkSession
    num_sampled = num_symbols * 2 // 3

    def compute_sample_ranks() -> DataFrame:
        if 3 * symbol_bits < 63:
            names = corpus.map_rows(
                shards, partial(_encode_triples, symbol_bits), _SHARD_SCHEMA
            )
        else:
            names = _sample_sort(
                shards, _build_triple_records, _rank_tuples, num_sampled, range_records
            )
        names = corpus.checkpoint_rows(names, "names")
        bits = min(3 * symbol_bits, 63)
        return compute_suffix_ranks(
            names, _sample_depth(depth), num_sampled, bits, range_records
        )

    if depth <= _BASE_DEPTH:
        return _sample_sort(
            shards,
            partial(_build_prefix_records, depth),
            _rank_tuples,
            num_symbols,
            range_records,
        )
    ranked = corpus.build_and_checkpoint(spark, compute_sample_ranks, "ranks").toDF(
        "shard", "sample_ranks"
    )
    joined = shards.join(ranked, "shard")
    build_records = partial(_build_suffix_records, depth)
    return _sample_sort(
        joined, build_records, _merge_residue_classes, num_symbols, range_records
    )


def _sample_depth(depth: int) -> int:
    """Return how many triples fit in a prefix after skipping up to two symbols to a sampled position."""
    return (depth - 2) // 3


def _full_prefix_mask(values: np.ndarray, depth: int) -> np.ndarray:
    """Return a mask of the positions with ``depth`` symbols before the next separator or the end."""
    mask = np.concatenate([values != 0, np.zeros(depth - 1, bool)])
    covered = 1
    while covered < depth:
        step = min(covered, depth - covered)
        mask = mask[:-step] & mask[step:]
        covered = covered + step
    return mask


def _gather_symbols(
    values: np.ndarray, starts: np.ndarray, offsets: Sequence[int], blank: int = 0
) -> np.ndarray:
    """Build records of ``blank`` uninitialized fields, then the symbols at ``offsets`` from each start."""
    records = np.empty((blank + len(offsets), len(starts)), np.int64)
    for field, offset in zip(records[blank:], offsets):
        values[offset:].take(starts, out=field, mode="clip")
    return records


def _build_prefix_records(
    depth: int, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    mask = _full_prefix_mask(values, depth)
    return mask, _gather_symbols(values, np.flatnonzero(mask), range(depth))


def _sample_positions(count: int) -> np.ndarray:
    """Return the positions 1 modulo 3, then 2 modulo 3. Each list ends in an incomplete triple."""
    return np.concatenate([np.arange(1, count + 3, 3), np.arange(2, count + 3, 3)])


def _build_triple_records(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    positions = _sample_positions(len(values))
    mask = _full_prefix_mask(np.pad(values, (0, 3)), 3)[positions]
    return mask, _gather_symbols(values, positions[mask], range(3))


def _encode_triples(bits: int, shards: Iterator[tuple]) -> Iterator[tuple]:
    """Bit-pack each triple into one integer that serves as its lexicographic name, avoiding a sort."""
    for shard, payload in shards:
        mask, (first, second, third) = _build_triple_records(parcels.unpack(payload)[0])
        names = np.zeros(len(mask), np.int64)
        names[mask] = (first << bits | second) << bits | third
        yield shard, parcels.pack(names)


def _build_suffix_records(
    depth: int, values: np.ndarray, sample_ranks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Build a record per suffix: residue, ranks of its first two sampled positions, head and tail.

    The head is its first two symbols. The tail is the end of its prefix that those ranks may not cover.
    """
    rank_by_position = np.zeros(len(values) + 3, np.int64)
    rank_by_position[_sample_positions(len(values))] = sample_ranks
    mask = _full_prefix_mask(values, depth)
    starts = np.flatnonzero(mask)
    records = _gather_symbols(
        values, starts, [0, 1, *range(3 * _sample_depth(depth), depth)], blank=3
    )
    residues = np.subtract(starts, starts // 3 * 3, out=records[0])
    rank_by_position.take(starts + (residues == 0), out=records[1], mode="clip")
    rank_by_position[1:].take(starts + (residues != 1), out=records[2], mode="clip")
    return mask, records


def _merge_residue_classes(records: np.ndarray) -> np.ndarray:
    """Merge the three residue classes by counting, for each suffix, the smaller suffixes in each class.

    Any two classes reach sampled positions at a common offset, where they can be compared by rank:
    offset 1 for classes 0 and 1, offset 0 for classes 1 and 2, and offset 2 for classes 2 and 0.
    """
    residues, first_ranks, second_ranks = records[:3]
    head = _rank_tuples(records[3:5])
    tail = _rank_tuples(records[5:])
    class_indices = [np.flatnonzero(residues == residue) for residue in range(3)]
    smaller_counts = np.zeros(len(residues), np.int64)
    for residue, (left_ranks, right_ranks) in enumerate(
        [
            (first_ranks, second_ranks),
            (first_ranks, first_ranks),
            (second_ranks, second_ranks),
        ]
    ):
        left = class_indices[residue]
        right = class_indices[(residue + 1) % 3]
        combined = np.concatenate([left, right])
        ranks = np.concatenate([left_ranks[left], right_ranks[right]])
        order = _rank_tuples([head[combined], ranks, tail[combined]])
        left_order = order[: len(left)]
        right_order = order[len(left) :]
        smaller_counts[left] += _count_smaller(order, len(combined))[left_order]
        smaller_counts[right] += _count_smaller(left_order, len(combined))[right_order]
    return smaller_counts


def _count_smaller(values: np.ndarray, limit: int) -> np.ndarray:
    counts = np.bincount(values, minlength=limit)
    return np.cumsum(counts) - counts


def _rank_tuples(fields: np.ndarray | list[np.ndarray]) -> np.ndarray:
    """Compute dense lexicographic ranks. Each sort key packs the prior ranks and as many new bits as fit."""
    max_key_bits = 63 - len(fields[0]).bit_length()
    key, used_bits = 0, 0
    for field in map(_compact_rank_bits, fields):
        remaining_bits = _bits(field)
        while used_bits + remaining_bits > max_key_bits:
            remaining_bits -= max_key_bits - used_bits
            key = _dense_rank(key << max_key_bits - used_bits | field >> remaining_bits)
            field = field & (1 << remaining_bits) - 1
            used_bits = _bits(key)
        key = key << remaining_bits | field if used_bits else field
        used_bits = used_bits + remaining_bits
    return _dense_rank(key)


def _compact_rank_bits(values: np.ndarray) -> np.ndarray:
    """Remove the unused bits between a rank's range id and its local rank, preserving sort order."""
    if _bits(values) <= 32:
        return values
    low = values & 2**32 - 1
    return values >> 32 << _bits(low) | low


def _bits(values: np.ndarray) -> int:
    return int(values.max(initial=0)).bit_length()


def _dense_rank(values: np.ndarray) -> np.ndarray:
    """Compute dense ranks. Values need spare bits for their indices, which avoids a much slower argsort."""
    shift = len(values).bit_length()
    packed = values << shift
    packed |= np.arange(len(values))
    packed.sort()
    order = packed & (1 << shift) - 1
    packed >>= shift
    ranks = np.zeros(len(values), np.int64)
    ranks[order[1:]] = (packed[1:] != packed[:-1]).astype(np.int64).cumsum()
    return ranks


def _sample_sort(
    shards: DataFrame,
    build_records: _RecordBuilder,
    rank_fn: _RankFunction,
    count: int,
    range_records: int,
) -> DataFrame:
    """Rank records globally across shards, and route each rank back to its original position.

    Splitters from a bounded sample range-partition the records. A shard sends each distinct record
    once, so even a string that fills a third of the text does not cause skew. With many ranges,
    records pass through intermediate nodes that each merge a subset and forward it like a shard.
    """
    # For small inputs, shrink ranges to as little as 1/32 of the target size to use all partitions.
    min_ranges = min(
        corpus.get_shuffle_partitions(shards.sparkSession), 32 * count // range_records
    )
    num_ranges = min(max(math.ceil(count / range_records), min_ranges, 1), _MOST_RANGES)
    splitters = (
        _splitters(shards, build_records, rank_fn, count, num_ranges)
        if num_ranges > 1
        else None
    )
    sorter = _SampleSorter(rank_fn, splitters)
    messages = corpus.map_rows(
        shards, partial(sorter.from_shards, build_records), _MESSAGE_SCHEMA
    )
    for hop in range(1, len(sorter.strides) + 1):
        messages = corpus.map_groups(
            messages, "stop", partial(sorter.outward, hop), _MESSAGE_SCHEMA
        )
    for hop in reversed(range(len(sorter.strides))):
        messages = corpus.map_groups(
            messages, "sender", partial(sorter.homeward, hop), _MESSAGE_SCHEMA
        )
    return messages.selectExpr("sender AS shard", "parcel AS values")


def _splitters(
    shards: DataFrame,
    build_records: _RecordBuilder,
    rank_fn: _RankFunction,
    count: int,
    num_ranges: int,
) -> np.ndarray:
    def sample_records(rows: Iterator[tuple]) -> Iterator[tuple]:
        for shard, *arrays in rows:
            records = build_records(*[parcels.unpack(array)[0] for array in arrays])[1]
            random_values = np.random.default_rng(shard).random(records.shape[1])
            yield (
                parcels.pack(
                    records[:, random_values < num_ranges * _SAMPLES_PER_RANGE / count]
                ),
            )

    sampled_rows = corpus.map_rows(shards, sample_records, "parcel binary").collect()
    sample = parcels.unpack_all(row.parcel for row in sampled_rows)
    return sample[
        :, np.argsort(rank_fn(sample))[_SAMPLES_PER_RANGE::_SAMPLES_PER_RANGE]
    ]


class _SampleSorter:
    """The stages of one sample sort, each processing the messages of one shard or routing node."""

    def __init__(self, rank_fn: _RankFunction, splitters: np.ndarray | None):
        self._order_of = rank_fn
        self._splitters = splitters
        self.strides = parcels.strides(
            1 if splitters is None else splitters.shape[1] + 1
        )

    def from_shards(
        self, build_records: _RecordBuilder, rows: Iterator[tuple]
    ) -> Iterator[tuple]:
        for shard, *arrays in rows:
            mask, records = build_records(
                *[parcels.unpack(array)[0] for array in arrays]
            )
            routing_state = np.zeros((2, len(mask)), np.int64)
            routing_state[0, mask] = yield from self._send(0, shard, records)
            yield -1 - shard, shard, 0, parcels.pack(routing_state)

    def outward(self, hop: int, node: int, rows: list[tuple]) -> Iterator[tuple]:
        """Forward a node's records to the next hop, or rank them if they have reached their range."""
        if node < 0:
            yield from ((node, *row) for row in rows)
            return
        senders, _, payloads = zip(*sorted(rows))
        batches = [parcels.unpack(payload) for payload in payloads]
        records = np.hstack(batches)
        sources = np.repeat(senders, [batch.shape[1] for batch in batches])
        if hop < len(self.strides):
            record_ids = yield from self._send(hop, node, records)
            yield -1 - node, node, hop, parcels.pack(np.vstack([record_ids, sources]))
        else:
            yield from _emit_rank_messages(
                node, hop - 1, sources, node << 32 | self._rank_range(records)
            )

    def homeward(self, hop: int, sender: int, rows: list[tuple]) -> Iterator[tuple]:
        """Map the ranks of the deduplicated records back to the sender's original records."""
        hop_arrays = []
        for node, message_hop, payload in sorted(rows):
            if message_hop == hop:
                hop_arrays.append(parcels.unpack(payload))
            else:
                yield node, sender, message_hop, payload
        if not hop_arrays:
            return
        (record_ids, sources), *responses = hop_arrays
        ranks = np.concatenate([[0], *[response[0] for response in responses]])
        has_duplicates = np.bincount(record_ids, minlength=len(ranks)) > 1
        ranks[1:] |= has_duplicates[1:]
        if hop:
            yield from _emit_rank_messages(sender, hop - 1, sources, ranks[record_ids])
        else:
            yield sender, sender, hop, parcels.pack(ranks[record_ids])

    def _rank_range(self, records: np.ndarray) -> np.ndarray:
        """Rank the records of one range. Records with equal prefixes get the same odd rank."""
        ranks = self._order_of(records)
        return (ranks + 1) << 1 | (np.bincount(ranks)[ranks] > 1)

    def _send(
        self, hop: int, sender: int, records: np.ndarray
    ) -> Generator[tuple, None, np.ndarray]:
        """Send the distinct records in order, and return each input record's 1-based index among them."""
        records, inverse_indices = _deduplicate_records(records)
        first_node, splitters = self._ways(hop, sender, records)
        ranks = self._order_of(np.hstack([records, splitters]))
        count = records.shape[1]
        index_by_rank = np.full(len(ranks), -1)
        index_by_rank[ranks[:count]] = np.arange(count)
        distinct_indices = index_by_rank[index_by_rank >= 0]
        id_by_rank = np.cumsum(index_by_rank >= 0)
        for bucket, indices in enumerate(
            np.split(distinct_indices, id_by_rank[ranks[count:]])
        ):
            if len(indices):
                node = first_node + bucket * self.strides[hop]
                yield node, sender, hop, parcels.pack(records.take(indices, 1))
        return id_by_rank[ranks[inverse_indices]]

    def _ways(
        self, hop: int, sender: int, records: np.ndarray
    ) -> tuple[int, np.ndarray]:
        """Return a sender's first destination node and the splitters between its destinations."""
        if self._splitters is None:
            return 0, records[:, :0]
        stride, start, end = self.strides[hop], 0, None
        if hop:
            start = sender - sender % self.strides[hop - 1]
            end = start + self.strides[hop - 1] - 1
        salt = zlib.crc32(b"%d" % sender) % stride
        return start + salt, self._splitters[:, start + stride - 1 : end : stride]


def _emit_rank_messages(
    node: int, hop: int, sources: np.ndarray, ranks: np.ndarray
) -> Iterator[tuple]:
    for start, size in zip(*parcels.find_equal_runs(sources)):
        yield node, sources[start], hop, parcels.pack(ranks[start : start + size])


def _deduplicate_records(records: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Drop the duplicates found by a single hash table probe. Return the rest and the inverse indices."""
    indices = np.arange(records.shape[1])
    hashes = np.zeros(records.shape[1], np.uint64)
    for field in records:
        hashes += field.view(np.uint64)
        hashes *= GOLDEN_RATIO_64
    bits = len(indices).bit_length() + 1
    slots = (hashes >> 64 - bits).view(np.int64)
    table = np.empty(2**bits, np.int32)
    table[slots] = indices
    candidates = table[slots].astype(np.intp)
    is_match = np.ones(len(indices), bool)
    for field in records:
        is_match &= field[candidates] == field
    canonical_indices = np.where(is_match, candidates, indices)
    is_canonical = canonical_indices == indices
    return (
        records.compress(is_canonical, axis=1),
        (np.cumsum(is_canonical) - 1)[canonical_indices],
    )
