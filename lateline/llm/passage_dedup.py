"""Remove passages that are exact or near duplicates of a passage in an earlier document.

1. Reduce each text to minimizer seeds: the word n-gram with the smallest hash in each sliding window.
2. Join each seed to its first occurrence in the corpus, so a passage in n documents yields n matches, not n squared.
3. Chain the matches between each document and source in order, with a gap penalty.
4. A first occurrence may be a partial quotation that masks a later text containing the full passage. Wherever this
   is possible, use every n-gram of the minimum passage length as a long seed and repeat steps 2 and 3.
5. Align each chain word by word with the surrounding span of the source, and extend it at both ends.
6. Edits may leave no seed-length n-gram intact, so wherever no passage was found, use every trigram as a dense seed.
   Its matches go through steps 3 and 5 if their contexts share enough n-grams.
   The rarest dense seeds in each span are matched against all earlier documents containing them, not just the first.
   Most of these matches are only boilerplate, so candidate pairs that may align around a match are found first,
   without pairing all documents that share a line. Only the matches for those pairs are enumerated and chained.

Data is only ever grouped into a bounded-size bucket, the matches for one pair of texts, or one document's chains.
Dense seeds produce many chains, so each is aligned independently and only the resulting passages are grouped.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lateline.llm.arrays import (
    is_in_range,
    pack_binary,
    expand_ranges,
    find_row_indices,
    find_run_offsets,
    unpack_binary,
)
from lateline.llm.cells import CHUNK_BYTES, Records, argsort_hashes
from lateline.llm.chaining import (
    Match,
    align_chain,
    chain_matches,
    select_covering_matches,
    max_allowed_edits,
)
from lateline.llm.dense_seeds import find_dense_matches, sample_seeds
from lateline.llm.first_holders import find_first_occurrences
from lateline.llm.further_holders import (
    find_additional_matches,
    find_rarest_seed_occurrences,
)
from lateline.llm.neighbourhoods import (
    MATCH_FIELDS,
    pack_matches,
    filter_matches_by_pairs,
    filter_by_context_similarity,
)
from lateline.llm.second_runs import find_candidate_pairs, attach_context_fingerprints
from lateline.llm.surroundings import (
    NGRAM_SIZE,
    may_align,
    may_extend_to_passage,
    share_runs,
)
from lateline.llm.tasks import (
    Columns,
    SaveFn,
    map_batches,
    map_texts,
    passing_steps,
    save_intermediate,
    temp_column_name,
    with_computed_columns,
)
from lateline.llm.words import Words, spaced_words

_PASSAGES_TYPE = "array<struct<start int, end int, n_words int, edits int, source_id long, source_word int>>"
_CHAIN_SCHEMA = (
    "doc_id long, source_id long, matches binary, start int, end int, low int, high int"
)
# The version distinguishes rows that share an id. Each passage is packed as
# (start word, end word, edits, source id, source start word).
_FOUND_PASSAGES_SCHEMA = "doc_id long, version long, found binary"
_NO_SEED = np.iinfo(np.int64).max
_WORD_BYTES = 4
_ROW_HASH_MULTIPLIER = 0x2545F4914F6CDD1D


def remove_repeated_passages(
    docs: DataFrame, min_words: int = 50, seed_words: int = 10, gap_cost: float = 0.1
) -> DataFrame:
    """Remove passages from ``text`` that share at least ``min_words`` words with a text that has a smaller ``doc_id``.

    Texts are tokenized on ASCII whitespace, with A-Z lowercased. An exact duplicate is found no matter how many texts
    quote parts of it. Editing up to 30% of a passage of 50 or more words always leaves matching trigrams. Near
    duplicates are searched for in the first document containing each such trigram, and in all documents containing
    the rarest ones. The earliest copy is kept, and repetition within a single text is ignored.

    Adds ``n_words``, ``n_removed_words`` and ``passages``, overwriting existing columns with these names. Each passage
    has ``start`` and ``end`` as code point offsets in the original text, ``n_words``, ``edits``, the ``source_id`` and
    the position of its first word in the source. Nested passages are dropped. For identical spans, ties are broken by
    fewest edits, then smallest source id.

    Texts are processed in full. Null or empty texts and rows without an id pass through unchanged. Duplicate rows are
    all kept, and rows that share an id are not compared with each other.
    """
    rows = (
        docs.select(F.col("doc_id").cast("long"), "text")
        .dropna()
        .withColumn("version", F.xxhash64("text"))
    )
    margin = min_words + seed_words
    with passing_steps() as save:
        matches = _find_short_matches(rows, seed_words, save)
        short_chains = save_intermediate(
            _chains(
                matches, seed_words, margin, lambda hits: chain_matches(hits, gap_cost)
            )
        )
    with passing_steps() as save:
        matches = _find_long_matches(rows, short_chains, seed_words, min_words, save)
        long_chains = _chains(
            matches,
            min_words,
            margin,
            lambda hits: chain_matches(select_covering_matches(hits), gap_cost),
        )
        long_chains = save_intermediate(long_chains)
    with passing_steps() as save:
        with passing_steps() as save_texts:
            texts = save_texts(
                _with_known_passages(rows, short_chains.union(long_chains), min_words)
            )
            n_words = texts.agg(F.sum("n_words")).first()[0] or 0
            passage_dfs = [
                save(
                    texts.filter(F.length("found") > 0).select(
                        "doc_id", "version", "found"
                    )
                )
            ]
            dense_matches = find_dense_matches(texts, n_words, min_words, save)
            fingerprints = save(
                _compute_word_fingerprints(texts.select("doc_id", "words"))
            )
        passage_dfs += map(
            save,
            _find_dense_passages(
                rows, dense_matches, fingerprints, n_words, min_words, gap_cost, save
            ),
        )
        passages_by_doc = save_intermediate(
            reduce(DataFrame.union, passage_dfs)
            .groupBy("doc_id", "version")
            .agg(F.collect_list("found"))
        )

    id_col, version_col, passages_col = temp_cols = [
        temp_column_name() for _ in passages_by_doc.columns
    ]
    join_condition = (docs["doc_id"] == F.col(id_col)) & (
        F.xxhash64(docs["text"]) == F.col(version_col)
    )
    joined = docs.join(passages_by_doc.toDF(*temp_cols), join_condition, "left")
    schema = (
        f"text string, n_words long, n_removed_words long, passages {_PASSAGES_TYPE}"
    )

    def deduplicate_batch(
        texts: pa.Array, is_null: pa.Array, packed_by_row: pa.Array
    ) -> Columns:
        words, cleaned = spaced_words(texts), texts.to_pylist()
        n_removed = np.zeros(len(texts), np.int64)
        passages = [[] for _ in cleaned]
        for row, packed in enumerate(packed_by_row.to_pylist()):
            if packed:
                unpacked = (
                    np.frombuffer(b"".join(packed), np.int64).reshape(-1, 5).copy()
                )
                unpacked[:, :2] += words.bounds[row]
                spans = _drop_nested_passages(unpacked.tolist())
                passages[row] = [
                    (*words.span(start, end), end - start, *rest)
                    for start, end, *rest in spans
                ]
                n_removed[row] = (
                    spans[-1][1]
                    - spans[0][0]
                    - sum(max(0, b[0] - a[1]) for a, b in pairwise(spans))
                )
                cleaned[row] = _remove_passages(cleaned[row], passages[row])
        cleaned = pa.array(
            cleaned, pa.string(), mask=is_null.to_numpy(zero_copy_only=False)
        )
        return {
            "text": cleaned,
            "n_words": np.diff(words.bounds),
            "n_removed_words": n_removed,
            "passages": passages,
        }

    extra_cols = F.col("text").isNull(), F.col(passages_col)
    return with_computed_columns(
        joined, deduplicate_batch, schema, *extra_cols, slice_bytes=CHUNK_BYTES
    ).drop(*temp_cols)


def find_minimizers(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and hashes of the minimizers, using ``size`` as both the n-gram and the window size."""
    ngrams = np.where(words.has_room(size), words.grams(size), _NO_SEED)
    extrema = np.pad(ngrams, size - 1, constant_values=_NO_SEED)
    # An n-gram is a minimizer if its hash equals the largest minimum among the windows that contain it.
    for combine in (np.minimum, np.maximum):
        for covered in (1 << power for power in range((size - 1).bit_length())):
            step = min(covered, size - covered)
            extrema = combine(extrema[step:], extrema[:-step])
    positions = np.flatnonzero((ngrams == extrema) & (ngrams != _NO_SEED))
    # In repetitive text all n-grams tie, so one seed per span of words is enough.
    rows = find_row_indices(words.bounds, positions)
    positions = positions[
        find_run_offsets(
            ngrams[positions], rows, (positions - words.bounds[rows]) // size
        )[:-1]
    ]
    return _with_numbered_repeats(
        positions, ngrams[positions], find_row_indices(words.bounds, positions)
    )


def _with_numbered_repeats(
    positions: np.ndarray, seeds: np.ndarray, rows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Add an extra seed, salted with its occurrence number, each time a seed repeats within a text.

    This lets a heavily repeated line match another text that also repeats it, not just the first text containing it.
    """
    order = argsort_hashes(seeds + rows * _ROW_HASH_MULTIPLIER)
    lengths = np.diff(find_run_offsets(seeds[order], rows[order]))
    counts = expand_ranges(np.zeros_like(lengths), lengths)
    repeats = order[counts > 0]
    return np.append(positions, positions[repeats]), np.append(
        seeds, seeds[repeats] + counts[counts > 0]
    )


def _find_short_matches(rows: DataFrame, size: int, save: SaveFn) -> DataFrame:
    def extract_seeds(batch: pa.RecordBatch) -> Records:
        words = spaced_words(batch["text"])
        return _build_seed_records(batch, words, *find_minimizers(words, size))

    return find_first_occurrences(rows, extract_seeds, save)


def _find_long_matches(
    rows: DataFrame, chains: DataFrame, seed_words: int, size: int, save: SaveFn
) -> DataFrame:
    """Find matches for the n-grams of ``size`` words that the short seeds leave unresolved.

    An n-gram contained in a single match is a known duplicate. An n-gram around a seed's first occurrence in the corpus
    is a known original, and its copies match it through that seed. Nearly every n-gram is one or the other.
    """

    def extract_seeds(batch: pa.RecordBatch) -> Records:
        words = spaced_words(batch["text"])
        starts, ends = _matched_ranges(batch["matches"], words)
        # A seed that already occurred in the same text is listed twice.
        is_new = (
            np.bincount(find_minimizers(words, seed_words)[0], minlength=len(words))
            == 1
        )
        first_seen = np.flatnonzero(
            is_new & ~is_in_range(len(words), starts, ends - seed_words + 1)
        )
        # Near a passage boundary, minimizer selection depends on words outside the passage.
        is_first = is_in_range(
            len(words),
            first_seen + 2 * seed_words - 1 - size,
            first_seen - seed_words + 2,
        )
        is_duplicate = is_in_range(len(words), starts, ends - size + 1)
        positions = np.flatnonzero(words.has_room(size) & ~is_first & ~is_duplicate)
        return _build_seed_records(
            batch, words, positions, words.grams_at(positions, size)
        )

    matches_by_doc = chains.groupBy("doc_id").agg(
        F.collect_list("matches").alias("matches")
    )
    return find_first_occurrences(
        rows.join(matches_by_doc, "doc_id", "left"), extract_seeds, save
    )


def _find_dense_passages(
    rows: DataFrame,
    dense_matches: DataFrame,
    marks: DataFrame,
    n_words: int,
    min_words: int,
    gap_cost: float,
    save: SaveFn,
) -> Iterator[DataFrame]:
    """Yield passages found from trigram matches with similar context in both texts, one DataFrame per shard."""
    direct_matches = dense_matches.filter(F.col("source_id").isNotNull()).select(
        "task", "size", *MATCH_FIELDS
    )
    occurrences = find_rarest_seed_occurrences(dense_matches, n_words, min_words, save)
    max_edits = max_allowed_edits(min_words)

    def filter_similar(
        predicate: Callable,
        matches: DataFrame,
        fingerprints: DataFrame,
        leading_only: bool,
    ) -> Iterator[DataFrame]:
        low_bytes = fingerprints.drop("high_marks")
        similarity_fn = partial(predicate, equal_words=min_words, edits=max_edits)
        return filter_by_context_similarity(
            matches,
            low_bytes,
            n_words,
            min_words + max_edits,
            similarity_fn,
            leading_only,
        )

    pair_dfs = [
        save(shard.select("doc_id", "source_id"))
        for shard in filter_similar(may_align, direct_matches, marks, leading_only=True)
    ]
    with passing_steps() as save_contexts:
        contexts = save_contexts(
            attach_context_fingerprints(
                occurrences, marks, n_words, min_words + max_edits
            )
        )
        pair_dfs += map(
            save, find_candidate_pairs(contexts, n_words, min_words, max_edits)
        )
    pairs = save(reduce(DataFrame.union, pair_dfs).distinct())
    candidate_ids = pairs.select(
        F.explode(F.array(*pairs.columns)).alias("doc_id")
    ).distinct()
    matches = filter_matches_by_pairs(direct_matches, pairs, n_words).union(
        find_additional_matches(occurrences, pairs, candidate_ids, n_words, save)
    )
    hashed = save(_tokenize_and_hash(rows.join(candidate_ids, "doc_id", "semi")))
    candidate_fingerprints = _compute_word_fingerprints(hashed.drop("version"))
    for shard in filter_similar(
        share_runs,
        save(pack_matches(matches, n_words)),
        candidate_fingerprints,
        leading_only=False,
    ):
        chains = _chains(
            shard, NGRAM_SIZE, 2 * min_words, lambda hits: chain_matches(hits, gap_cost)
        )
        yield _find_chain_passages(chains, hashed, min_words)


def _with_known_passages(
    rows: DataFrame, chains: DataFrame, min_words: int
) -> DataFrame:
    """Return each text's hashed ``words``, the passages ``found`` so far and their ``known`` ranges.

    Texts too short to contain a passage are emptied so that they produce no seeds. So are exact duplicates, which are
    represented by their source.
    """

    def annotate_batch(batch: pa.RecordBatch) -> Columns:
        (words, bounds), known_ranges, passages = (
            unpack_binary(batch["words"], np.int32),
            [b""] * len(batch),
            [b""] * len(batch),
        )
        lengths = np.diff(bounds)
        is_source = lengths >= min_words
        for row, spans in _align_chains_by_row(
            words, bounds, batch["chains"], min_words
        ).items():
            passages[row] = _pack_passages(spans)
            is_source[row] &= all(
                edits > 0 or end - start < lengths[row]
                for start, end, edits, *_ in spans
            )
            # Omit the ranges of an emptied text, since they would overlap the texts that follow it.
            known_ranges[row] = np.array(
                [span[:2] for span in spans if is_source[row]], np.int32
            ).tobytes()
        source_words = pc.if_else(is_source, batch["words"], b"")
        return {
            "doc_id": batch["doc_id"],
            "words": source_words,
            "n_words": lengths,
            "version": batch["version"],
            "found": passages,
            "known": known_ranges,
            "sample": sample_seeds(
                *unpack_binary(source_words, np.int32), batch["doc_id"].to_numpy()
            ),
        }

    # Both joins read the same rows and columns of this DataFrame, so Spark hashes and shuffles the words only once.
    hashed = _tokenize_and_hash(rows).filter(F.col("source_id").isNotNull())
    texts = hashed.join(
        _with_source_words(chains, hashed).toDF("source_id", "chains"),
        "source_id",
        "left",
    )
    schema = f"{_FOUND_PASSAGES_SCHEMA}, words binary, n_words long, known binary, sample array<long>"
    return map_batches(
        texts.withColumnRenamed("source_id", "doc_id"),
        partial(map, annotate_batch),
        schema,
    )


def _compute_word_fingerprints(hashed: DataFrame) -> DataFrame:
    """Given ids and hashed words, extract the low byte of each hash as ``marks`` and the next as ``high_marks``."""

    def split_bytes(batch: pa.RecordBatch) -> Columns:
        words, bounds = unpack_binary(batch["words"], np.int32)
        low, high = (
            pack_binary(part.astype(np.uint8), bounds) for part in (words, words >> 8)
        )
        return {"id": batch["id"], "marks": low, "high_marks": high}

    return map_batches(
        hashed.toDF("id", "words"),
        partial(map, split_bytes),
        "id long, marks binary, high_marks binary",
    )


def _matched_ranges(chains: pa.Array, words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets in ``words`` of the matches in each row's chains."""
    matches, bounds = unpack_binary(chains.flatten(), np.int32)
    starts, _, lengths = matches.reshape(-1, 3).T
    rows = np.repeat(chains.value_parent_indices().to_numpy(), np.diff(bounds) // 3)
    return words.bounds[rows] + starts, np.minimum(
        words.bounds[rows] + starts + lengths, words.bounds[rows + 1]
    )


def _build_seed_records(
    batch: pa.RecordBatch, words: Words, positions: np.ndarray, seeds: np.ndarray
) -> Records:
    rows = find_row_indices(words.bounds, positions)
    return {
        "seed": seeds,
        "doc_id": batch["doc_id"].to_numpy()[rows],
        "start": positions - words.bounds[rows],
    }


def _chains(
    matches: DataFrame,
    size: int,
    margin: int,
    chained: Callable[[list[Match]], list[list[Match]]],
) -> DataFrame:
    """Return one row per chain, with the source word range ``low`` to ``high`` that it may align with."""

    def build_chains(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        for seeds in _rebatch_by_pair(batches):
            chains = [
                (doc_id, source_id, chain)
                for doc_id, source_id, pair_matches in _merge_seed_matches(seeds, size)
                for chain in chained(pair_matches)
            ]
            yield {
                "doc_id": [doc_id for doc_id, _, _ in chains],
                "source_id": [source_id for _, source_id, _ in chains],
                "matches": [
                    np.array(chain, np.int32).tobytes() for _, _, chain in chains
                ],
                "start": [chain[0].start for _, _, chain in chains],
                "end": [chain[-1].start + chain[-1].length for _, _, chain in chains],
                "low": [max(0, chain[0].origin - margin) for _, _, chain in chains],
                "high": [
                    chain[-1].origin + chain[-1].length + margin
                    for _, _, chain in chains
                ],
            }

    by_pair = (
        matches.select(*MATCH_FIELDS)
        .repartition("doc_id", "source_id")
        .sortWithinPartitions("doc_id", "source_id")
    )
    return map_batches(by_pair, build_chains, _CHAIN_SCHEMA)


def _rebatch_by_pair(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rebatch sorted matches so that no ``doc_id, source_id`` pair is split across batches."""
    pending = []
    for batch in filter(len, batches):
        if last_pair_start := find_run_offsets(
            batch["doc_id"].to_numpy(), batch["source_id"].to_numpy()
        )[-2]:
            yield pa.Table.from_batches([*pending, batch[:last_pair_start]])
            pending = []
        pending.append(batch[last_pair_start:])
    if pending:
        yield pa.Table.from_batches(pending)


def _merge_seed_matches(
    seeds: pa.Table, size: int
) -> Iterator[tuple[int, int, list[Match]]]:
    """Yield ``(doc_id, source_id, matches)`` per pair, merging seeds that overlap or are adjacent in both texts."""
    docs, starts, sources, origins = (seeds[name].to_numpy() for name in MATCH_FIELDS)
    order = np.lexsort((starts, origins - starts, sources, docs))
    docs = docs[order]
    sources = sources[order]
    starts = starts[order]
    origins = origins[order]
    bounds = find_run_offsets(
        docs, sources, origins - starts, np.cumsum(np.diff(starts, prepend=0) > size)
    )
    first, last = bounds[:-1], bounds[1:] - 1
    lengths = starts[last] + size - starts[first]
    matches = list(
        map(Match, starts[first].tolist(), origins[first].tolist(), lengths.tolist())
    )
    for begin, end in pairwise(find_run_offsets(docs[first], sources[first]).tolist()):
        yield docs[first[begin]], sources[first[begin]], matches[begin:end]


def _tokenize_and_hash(rows: DataFrame) -> DataFrame:
    def hash_words(batch: pa.RecordBatch) -> Columns:
        words = spaced_words(batch["text"])
        packed = pack_binary(words.hashes.astype(np.int32), words.bounds)
        return {
            "source_id": batch["doc_id"],
            "version": batch["version"],
            "words": packed,
        }

    return map_texts(
        rows, hash_words, "source_id long, version long, words binary", CHUNK_BYTES
    )


def _slice_words(words: str, low: str, high: str) -> Column:
    return F.substring(
        words, F.col(low) * _WORD_BYTES + 1, (F.col(high) - F.col(low)) * _WORD_BYTES
    )


def _with_source_words(chains: DataFrame, hashed: DataFrame) -> DataFrame:
    """Return ``doc_id, chains``. Each chain is shuffled with only the source words around it, not the full source."""
    words = _slice_words("words", "low", "high").alias("words")
    chain = F.struct("source_id", "version", "matches", "start", "end", "low", words)
    return (
        chains.join(hashed, "source_id")
        .groupBy("doc_id")
        .agg(F.collect_list(chain).alias("chains"))
    )


def _find_chain_passages(
    chains: DataFrame, hashed: DataFrame, min_words: int
) -> DataFrame:
    """Align each chain independently on spans of both texts and return the passages that meet ``min_words``."""

    def align_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            candidates = batch.select(
                ["source_id", "matches", "low", "words", "first", "near"]
            ).to_pylist()
            aligned = (
                _iter_chain_passages(
                    np.frombuffer(chain["near"], np.int32),
                    chain["first"],
                    chain,
                    min_words,
                )
                for chain in candidates
            )
            packed = pa.array(
                (_pack_passages(passages) or None for passages in aligned), pa.binary()
            )
            result = (
                batch.select(["doc_id", "version"])
                .append_column("found", packed)
                .drop_null()
            )
            yield {name: result[name] for name in result.column_names}

    context_bounds = {
        "first": F.greatest(F.lit(0), F.col("start") - 2 * min_words),
        "last": F.col("end") + 2 * min_words,
    }
    with_source = chains.join(hashed.drop("version"), "source_id").withColumn(
        "words", _slice_words("words", "low", "high")
    )
    paired = with_source.withColumns(context_bounds).join(
        hashed.toDF("doc_id", "version", "near"), "doc_id"
    )
    return map_batches(
        paired.withColumn("near", _slice_words("near", "first", "last")),
        align_batches,
        _FOUND_PASSAGES_SCHEMA,
    )


def _align_chains_by_row(
    words: np.ndarray, bounds: np.ndarray, chains_by_row: pa.Array, min_words: int
) -> dict[int, list[tuple]]:
    """Map each row to its passages that meet ``min_words``, as ``(start, end, edits, source_id, source_word)``."""
    chains = chains_by_row.flatten()
    rows = chains_by_row.value_parent_indices().to_numpy()
    passages_by_row = {}
    (matches, match_bounds), (source_words, source_bounds) = (
        unpack_binary(chains.field(name), np.int32) for name in ("matches", "words")
    )
    starts, origins, lengths = (
        matches[match_bounds[:-1] + field] for field in range(3)
    )
    is_candidate = (np.diff(match_bounds) > 3) | (lengths >= min_words)
    singletons = np.flatnonzero(
        ~is_candidate & (np.diff(source_bounds) > 0) & (np.diff(bounds)[rows] > 0)
    )
    starts = bounds[rows] + starts
    origins = source_bounds[:-1] + origins - chains.field("low").to_numpy()
    is_candidate[singletons] = may_extend_to_passage(
        words,
        source_words,
        starts[singletons],
        origins[singletons],
        lengths[singletons],
        min_words,
    )
    for row, chain in zip(
        rows[is_candidate].tolist(),
        pa.record_batch(chains.filter(is_candidate)).to_pylist(),
    ):
        first = max(0, chain["start"] - 2 * min_words)
        end = chain["end"] + 2 * min_words
        for passage in _iter_chain_passages(
            words[bounds[row] : bounds[row + 1]][first:end], first, chain, min_words
        ):
            passages_by_row.setdefault(row, []).append(passage)
    return passages_by_row


def _iter_chain_passages(
    context: np.ndarray, first: int, chain: dict, min_words: int
) -> Iterator[tuple]:
    """Yield one chain's passages in the same format as ``_align_chains_by_row``.

    ``context`` holds the document's words starting at position ``first``.
    """
    matches = np.frombuffer(chain["matches"], np.int32).reshape(-1, 3).tolist()
    shifted = [
        Match(start - first, origin - chain["low"], length)
        for start, origin, length in matches
    ]
    for span in align_chain(
        context.tolist(), np.frombuffer(chain["words"], np.int32).tolist(), shifted
    ):
        if span.equal_words >= min_words:
            yield first + span.start, first + span.end, span.edits, chain[
                "source_id"
            ], chain["low"] + span.origin


def _drop_nested_passages(passages: Iterable[tuple]) -> list[tuple]:
    outermost: list[tuple] = []
    for passage in sorted(
        passages, key=lambda passage: (passage[0], -passage[1], passage[2:])
    ):
        if not outermost or passage[1] > outermost[-1][1]:
            outermost.append(passage)
    return outermost


def _pack_passages(passages: Iterable[tuple]) -> bytes:
    return np.array(_drop_nested_passages(passages), np.int64).tobytes()


def _remove_passages(text: str, passages: list[tuple]) -> str:
    """Remove each passage and its trailing whitespace from ``text``."""
    ends = [passage[1] for passage in passages]
    starts = [passage[0] for passage in passages[1:]]
    remaining = (
        text[end:start].lstrip() for end, start in zip(ends, [*starts, len(text)])
    )
    return text[: passages[0][0]] + "".join(remaining)
