"""Scoring documents by how much better a target model predicts them than a background model.

Both are word-bigram models with the same smoothing over one shared vocabulary,
the words of all texts. Every word and word pair has a count of its own, known by
its 64-bit hash. The background model counts all texts, the target model the chosen ones;
the background's counts are scaled to the target's number of words, so that smoothing
weighs the same in both. A document's score is the mean over its words of the target
model's loss less the background model's; negative means target-like. Its own words are
taken out of both models first, so a chosen document scores like an equal one left out.

Texts are dealt to chunks. A chunk sends each of its n-grams once, to the part of
the hash range that it falls in; the part adds up all chunks' counts and answers
each chunk with the totals of what it sent. So no task needs a whole model, and a
very common n-gram weighs no more than a rare one.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.shared import read_table, stored
from eventide.llm.textblocks import MULTIPLIER, mix, text_blocks, word_hashes

CHUNK_BYTES = 1 << 23
# Parts grow more slowly than chunks, or each of their many pairs would hold next to nothing.
PARTS_POWER = 0.8
MODELS = ("background", "target")
NGRAMS = "chunk int, part int, keys binary, background binary, target binary"
TOTALS = ("chunk int, part int, background binary, target binary, "
          "vocabulary long, background_words long, target_words long")


def pack(values: np.ndarray) -> bytes:
    """Integers as bytes of equal weight side by side, so that leading zeros compress to nothing."""
    return values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def unpack(raw: bytes, kind: type) -> np.ndarray:
    planes = np.frombuffer(raw, np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def ngram_keys(texts: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Per word its key (even) and the key of its pair with the word before (odd).

    Also returns which words begin a text, whose pair has no meaning, and the number
    of words of each text.
    """
    found = [(np.zeros(0, np.uint64),) * 2 + (np.zeros(0, bool), np.zeros(0, np.int64))]
    for _, data, offsets in text_blocks(texts.to_batches()):
        words, bounds = word_hashes(data, offsets)
        before = np.concatenate([np.zeros(1, np.uint64), words[:-1]])[:len(words)]
        pairs = mix(before * np.uint64(MULTIPLIER) + words)
        opens = np.zeros(len(words) + 1, bool)
        opens[bounds[:-1]] = True
        found.append((words & ~np.uint64(1), pairs | np.uint64(1), opens[:-1], np.diff(bounds)))
    words, pairs, opens, sizes = map(np.concatenate, zip(*found))
    return words, pairs, opens, sizes


def chosen(texts: pa.Table, target: pa.Table) -> np.ndarray:
    """Which texts the target names."""
    ids = target["doc_id"].combine_chunks()
    return pc.is_in(texts["doc_id"], value_set=ids, skip_nulls=True).to_numpy().astype(np.int64)


def count_ngrams(texts: DataFrame, target: DataFrame, parts: int) -> DataFrame:
    """Occurrences of every n-gram of a chunk of ``texts`` ``(chunk, doc_id, text)`` in both models.

    ``target`` is ``(chunk, doc_id)``. One row for each chunk and part of the hash range, with
    keys in order as differences.
    """
    borders = np.array([part * (1 << 64) // parts for part in range(1, parts)], np.uint64)
    kinds = (pa.int32(), pa.int32(), pa.binary(), pa.binary(), pa.binary())

    def count(texts: pa.Table, target: pa.Table) -> pa.Table:
        rows = []
        if len(texts):
            words, pairs, opens, lengths = ngram_keys(texts)
            aimed = np.repeat(chosen(texts, target), lengths)
            keys, places = np.unique(np.concatenate([words, pairs[~opens]]), return_inverse=True)
            aims = np.bincount(places, np.concatenate([aimed, aimed[~opens]]), len(keys))
            cuts = np.searchsorted(keys, borders)
            split = [np.split(column, cuts) for column in (keys, np.bincount(places, minlength=len(keys)), aims)]
            rows = [(texts["chunk"][0].as_py(), part, pack(np.diff(own, prepend=np.uint64(0))),
                     *[pack(number.astype(np.int32)) for number in numbers])
                    for part, (own, *numbers) in enumerate(zip(*split)) if len(own)]
        return pa.table([pa.array(column, kind) for column, kind in zip(
            zip(*rows) if rows else [()] * 5, kinds)], ["chunk", "part", "keys", *MODELS])

    return texts.groupBy("chunk").cogroup(target.groupBy("chunk")).applyInArrow(count, NGRAMS)


def total_counts(ngrams: DataFrame) -> DataFrame:
    """For each chunk and part, both models' counts of the n-grams that it sent, in order.

    A row without a chunk has the part's number of different words and both models'
    number of words.
    """
    def add(table: pa.Table) -> pa.Table:
        part, chunks = table["part"][0].as_py(), table["chunk"].to_pylist()
        sent = [np.cumsum(unpack(raw.as_py(), np.uint64), dtype=np.uint64) for raw in table["keys"]]
        ends = np.cumsum([len(own) for own in sent])
        keys, places = np.unique(np.concatenate(sent), return_inverse=True)
        places = np.split(places, ends[:-1])
        totals = np.zeros((2, len(keys)), np.int64)
        for total, model in zip(totals, MODELS):
            for place, raw in zip(places, table[model]):
                # A chunk sends an n-gram once, so no place comes twice.
                total[place] += unpack(raw.as_py(), np.int32)
        words = totals[:, keys % np.uint64(2) == 0]
        rows = [(None, part, None, None, words.shape[1], int(words[0].sum()), int(words[1].sum()))]
        rows += [(chunk, part, pack(totals[0, place]), pack(totals[1, place]), None, None, None)
                 for chunk, place in zip(chunks, places)]
        kinds = (pa.int32(), pa.int32(), pa.binary(), pa.binary(), pa.int64(), pa.int64(), pa.int64())
        return pa.table([pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)],
                        ["chunk", "part", *MODELS, "vocabulary", "background_words", "target_words"])

    return ngrams.groupBy("part").applyInArrow(add, TOTALS)


def own_counts(places: np.ndarray, texts: np.ndarray, size: int) -> np.ndarray:
    """How often each n-gram, given by its place among ``size``, occurs in its own text."""
    _, inverse, counts = np.unique(texts * size + places, return_inverse=True, return_counts=True)
    return counts[inverse]


def log_chances(word: np.ndarray, pair: np.ndarray, opens: np.ndarray, all_words: np.ndarray,
                vocabulary: int, word_prior: float = 0.5, pair_prior: float = 50.0) -> np.ndarray:
    """Log chance of each word after the one before it, from the counts of the words and pairs.

    The word's own frequency counts as ``pair_prior`` more observations of every pair.
    """
    own = (word + word_prior) / (all_words + word_prior * vocabulary)
    context = np.concatenate([np.zeros(1, np.int64), word[:-1]])[:len(word)]
    return np.log(np.where(opens, own, (pair + pair_prior * own) / (context + pair_prior)))


def score_cross_entropy(docs: DataFrame, target: DataFrame) -> DataFrame:
    """``doc_id, difference, n_words`` for every row of ``docs`` ``(doc_id, text)``.

    ``target`` names the ``doc_id`` of the texts that the target model counts; ids that ``docs``
    lacks, and null ones, add nothing. A text without words, or null, differs by 0.
    """
    chunks = -(-(docs.agg(F.sum(F.octet_length("text"))).first()[0] or 1) // CHUNK_BYTES)
    parts = math.ceil(chunks ** PARTS_POWER)

    def chunk(*spread: str) -> Column:
        return F.pmod(F.xxhash64("doc_id", *spread), F.lit(chunks)).cast("int").alias("chunk")

    # Texts without an id are in no target, so any chunk will do.
    own = F.when(F.col("doc_id").isNull(), chunk("text")).otherwise(chunk())
    texts = docs.select(own.alias("chunk"), "doc_id", "text")
    aims = target.where("doc_id IS NOT NULL").select(chunk(), "doc_id").distinct()
    counts = stored(total_counts(stored(count_ngrams(texts, aims, parts))))
    vocabulary, *sizes = counts.where("chunk IS NULL").agg(
        *[F.coalesce(F.sum(name), F.lit(0)) for name in ("vocabulary", "background_words", "target_words")]
    ).first()
    scales = (sizes[1] / max(sizes[0], 1), 1)

    def score(table: pa.Table, answers: pa.Table) -> pa.Table:
        words, pairs, opens, lengths = ngram_keys(table)
        keys = np.unique(np.concatenate([words, pairs[~opens]]))
        aimed = chosen(table, answers)
        answers = answers.filter(pc.is_valid(answers["part"])).sort_by("part")
        # The pair of a word that begins a text was not counted, and is not used.
        word = np.searchsorted(keys, words)
        pair = np.where(opens, 0, np.searchsorted(keys, pairs))
        place = np.repeat(np.arange(len(lengths)), lengths)
        own_word = own_counts(word, place, len(keys))
        own_pair = np.zeros(len(words), np.int64)
        own_pair[~opens] = own_counts(pair[~opens], place[~opens], len(keys))
        losses = np.zeros(len(words))
        for name, size, scale, inside, sign in zip(MODELS, sizes, scales, (np.ones_like(aimed), aimed), (1, -1)):
            known = np.concatenate([np.zeros(0, np.int64),
                                    *[unpack(raw.as_py(), np.int64) for raw in answers[name]]])
            mine = inside[place]
            losses += sign * log_chances(
                scale * (known[word] - mine * own_word), scale * (known[pair] - mine * own_pair), opens,
                scale * (size - mine * lengths[place]), vocabulary)
        summed = np.concatenate([[0.0], np.cumsum(losses)])
        bounds = np.concatenate([[0], np.cumsum(lengths)])
        difference = (summed[bounds[1:]] - summed[bounds[:-1]]) / np.maximum(lengths, 1)
        return pa.table([table["doc_id"], pa.array(difference), pa.array(lengths, pa.int64())],
                        ["doc_id", "difference", "n_words"])

    # A chunk's answers come with the target's ids in it.
    answers = counts.where("chunk IS NOT NULL").select("chunk", "part", *MODELS).unionByName(
        aims, allowMissingColumns=True)
    result = texts.select("doc_id", F.lit(0.0).alias("difference"), F.lit(0).cast("long").alias("n_words")).schema
    return texts.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(score, result)


def document_cross_entropy(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's cross-entropy difference; the target is all documents labelled good and not toxic."""
    good = read_table(spark, tables, "labels").where("quality = 1 AND toxic = 0")
    return score_cross_entropy(read_table(spark, tables, "documents"), good)
