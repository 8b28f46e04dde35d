"""Inverted index of segment subsets, used to generate candidate pairs for the Jaccard similarity join.

The index is built in two stages. The first counts the subsets of all texts and prunes the texts that
can allocate every probe to a unique subset, which is most of them. The second generates one-deletion
neighbourhoods, which have several times as many keys, for the remaining texts only.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from vecgroups.kernels.arrow import Columns, prefetch_batches
from vecgroups.llm.segments import Segments
from vecgroups.llm.tally import Keys, map_with_counts
from vecgroups.llm.texts import READ_AHEAD_BYTES
from vecgroups.llm.words import hash_words, run_indices

CHUNK_BYTES = 2**21
# Fixed overhead added to each text's length, which bounds the number of texts in a chunk.
BYTES_PER_TEXT = 64
# A node ID packs the chunk ID and the row index within that chunk.
NODE_BITS, _PLACE_BITS = 48, 20

_DIGEST_CACHE_SIZE = 200_000
_SUBSET, _DELETION, _TOKEN = range(3)


@dataclass(frozen=True)
class SimilarityConfig:
    """Two texts match if the Jaccard similarity of their ``width``-word shingles is at least ``percent``."""

    width: int = 5
    percent: int = 75

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "shingles need at least one word, and the percentage must be from 1 to 100"
            )

    def segments(self, texts: pa.ChunkedArray) -> Segments:
        """Return the hashed shingle set of each text, partitioned into segments."""
        words = hash_words(pc.ascii_lower(texts.combine_chunks()))
        return Segments(
            words.windows(self.width, keep_short=True).distinct(), self.percent
        )


def prefilter_candidates(
    texts: DataFrame, n_bytes: int, similarity: SimilarityConfig
) -> DataFrame:
    """Return one row per ``digest`` with its ``node``, ``n_shingles`` and ``text`` (null if it cannot have a match)."""

    def extract_keys(chunk: pa.Table) -> tuple[tuple[pa.Table, Segments], Keys]:
        segments = similarity.segments(chunk["text"])
        return (chunk, segments), [segments.keys]

    def prune_texts(
        prepared: tuple[pa.Table, Segments], counts: Sequence[np.ndarray]
    ) -> Columns:
        chunk, segments = prepared
        is_candidate = segments.may_have_partner(counts[0][:, 0] == 1)
        row_indices = np.arange(len(chunk))
        return {
            "digest": chunk["digest"],
            "node": chunk["chunk"].to_numpy() << _PLACE_BITS | row_indices,
            "n_shingles": segments.sets.counts,
            "text": chunk["text"].take(pa.array(row_indices, mask=~is_candidate)),
        }

    chunked_df, n_chunks = _repartition_by_chunk(
        texts.mapInArrow(_drop_recent_duplicates, texts.schema), "digest", n_bytes
    )
    schema = "digest string, node bigint, n_shingles bigint, text string"
    return map_with_counts(
        chunked_df.dropDuplicates(["chunk", "digest"]),
        n_chunks,
        extract_keys,
        prune_texts,
        schema,
    )


def build_index_entries(
    texts: DataFrame, n_bytes: int, similarity: SimilarityConfig
) -> DataFrame:
    """Build the inverted index, with an entry for each posting ``list`` that a ``node`` is ``listed`` in or ``probes``.

    For any two similar sets, the larger probes a posting list that contains the other. Entries that
    cannot match another node are omitted. Each entry includes its set's ``size`` and ``n_shared``, an
    upper bound on the number of shingles the set shares with any other.
    """

    def extract_keys(chunk: pa.Table) -> tuple[tuple[np.ndarray, Segments], Keys]:
        segments = similarity.segments(chunk["text"])
        return (chunk["node"].to_numpy(), segments), [
            segments.keys,
            segments.deletions[1],
            segments.sets.values,
        ]

    def build_entries(
        prepared: tuple[np.ndarray, Segments], counts: Sequence[np.ndarray]
    ) -> Columns:
        nodes, segments = prepared
        sizes = segments.sets.counts
        n_shared = np.bincount(
            run_indices(sizes)[counts[_TOKEN][:, _TOKEN] > 1], minlength=len(sizes)
        )
        keys, placements, listed, probes = map(
            np.concatenate, zip(*_iter_postings(segments, counts))
        )
        set_indices = segments.placed_set[placements]
        can_match = (listed | probes) & (100 * n_shared >= similarity.percent * sizes)[
            set_indices
        ]
        set_columns = {"node": nodes, "size": sizes, "n_shared": n_shared}
        entries = {
            "list": keys[can_match].view(np.int64),
            "listed": listed[can_match],
            "probes": probes[can_match],
        }
        return entries | {
            name: values[set_indices[can_match]] for name, values in set_columns.items()
        }

    schema = "list bigint, listed boolean, probes boolean, node bigint, size bigint, n_shared bigint"
    # A text has about four times as many keys here as in the prefilter stage.
    return map_with_counts(
        *_repartition_by_chunk(texts, "node", 4 * n_bytes),
        extract_keys,
        build_entries,
        schema,
    )


def _iter_postings(
    segments: Segments, counts: Sequence[np.ndarray]
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the keys, placements, and ``listed`` and ``probes`` masks for each type of posting list.

    A subset's key identifies the posting list of the sets that have that subset. The key's bitwise
    complement identifies the list of the sets that have that subset plus one token.
    """
    subsets, deletion_keys = segments.deletions
    n_equal = counts[_SUBSET][:, _SUBSET] - 1
    n_longer = counts[_SUBSET][:, _DELETION]
    n_shorter = counts[_DELETION][:, _SUBSET]
    second_probe_costs = n_longer + np.bincount(
        subsets, n_shorter, len(n_equal)
    ).astype(np.int64)
    n_probes, needs_fallback = segments.allocate(n_equal, second_probe_costs)

    placements = segments.placement
    all_false = np.zeros(len(n_equal), bool)
    yield segments.keys, placements, n_equal + n_longer > 0, (n_probes > 0) & (
        n_equal > 0
    )
    yield ~segments.keys, placements, all_false, (n_probes > 1) & (n_longer > 0)
    subsets = subsets[n_shorter > 0]
    deletion_keys = deletion_keys[n_shorter > 0]
    yield deletion_keys, placements[subsets], all_false[subsets], n_probes[subsets] > 1
    yield ~deletion_keys, placements[subsets], segments.n_tokens[
        subsets
    ] > 2, all_false[subsets]
    # In the rare case that a set's tokens hash to too few segments, fall back to probing its whole band.
    yield segments.band_keys, np.arange(len(needs_fallback)), np.ones(
        len(needs_fallback), bool
    ), needs_fallback


def _repartition_by_chunk(
    texts: DataFrame, identity: str, n_bytes: int
) -> tuple[DataFrame, int]:
    """Hash ``identity`` into a ``chunk`` column and repartition by it, using the session's shuffle partition count.

    Returns the repartitioned DataFrame and the number of chunks.
    """
    n_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_chunks = n_bytes // CHUNK_BYTES + 1
    chunked_df = texts.withColumn("chunk", pmod(xxhash64(identity), lit(n_chunks)))
    return chunked_df.repartition(n_partitions, "chunk"), n_chunks


def _drop_recent_duplicates(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Drop rows with recently seen digests before the shuffle, without sorting the texts as an aggregation would."""
    seen = set()
    for batch in prefetch_batches(batches, READ_AHEAD_BYTES):
        unseen = {
            digest: i
            for i, digest in enumerate(batch["digest"].to_pylist())
            if digest not in seen
        }
        seen = seen.union(unseen) if len(seen) < _DIGEST_CACHE_SIZE else set(unseen)
        yield batch.take(pa.array(unseen.values(), pa.int64()))
