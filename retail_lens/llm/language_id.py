"""Identify the language of texts by rank-order n-gram profiles.

A profile lists the most frequent letter sequences of one to three characters in order of frequency.
A document gets the language whose profile its own list matches best: for each of its n-grams the
out-of-place distance is how far apart the two ranks are, or the profile's length if the n-gram is
missing there.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .batches import append_columns, offsets_of, pieces, texts_of
from .work_tables import WorkTables

#: N-grams in a profile, of a language or of a document.
PROFILE_SIZE = 300

UNDETERMINED = "und"

#: A score is too low if it lies so many interquartile ranges below the first quartile of labelled texts.
FENCE = 2.5

#: Labelled texts needed to learn a bound from, and the bound where there are fewer.
LEAST_TEXTS, USUAL_BOUND = 50, 0.35

#: Bytes of text whose n-grams are counted at a time, and texts identified at a time.
SLICE_BYTES = 1 << 17

#: Counted n-grams of slices that are held before they are merged.
MERGED_AT = 1 << 20

_WIDE = np.uint64(48)


@cache
def _letters() -> np.ndarray:
    """For each code point 0 if it is no letter, else its lower-case form in 16 bits."""
    table = np.zeros(0x110000, np.uint16)
    for point in range(0x110000):
        if (letter := chr(point)).isalpha():
            lower = ord(letter.lower()[0])
            table[point] = (lower ^ (lower >> 16)) & 0xFFFF or 1
    return table


def ngrams(texts: pa.Array, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Label, n-gram and count, by label and n-gram, over texts labelled with numbers below 2**16.

    Runs of other characters than letters count as one gap, and a gap stands before each text.  Texts
    are read in slices, so a long one needs little more memory than its distinct n-grams.
    """
    found = []
    for grams in _slices(texts, labels.astype(np.uint64)):
        grams.sort()
        new = np.flatnonzero(np.append(True, grams[1:] != grams[:-1])) if len(grams) else np.empty(0, np.int64)
        found.append((grams[new], np.diff(np.append(new, len(grams)))))
        if sum(len(values) for values, _ in found[1:]) > MERGED_AT:
            found = [_merged(found)]
    values, counts = _merged(found)
    return (values >> _WIDE).astype(np.int64), values & np.uint64((1 << 48) - 1), counts


def _merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values of all parts in ascending order, with their counts added up."""
    if len(parts) == 1:
        return parts[0]
    if not parts:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    values, counts = (np.concatenate(column) for column in zip(*parts))
    order = np.argsort(values, kind="stable")
    values, counts = values[order], counts[order]
    new = np.flatnonzero(np.append(True, values[1:] != values[:-1])) if len(values) else np.empty(0, np.int64)
    return values[new], np.add.reduceat(counts, new) if len(new) else counts


def _slices(texts: pa.Array, labels: np.ndarray) -> Iterator[np.ndarray]:
    """Labelled n-grams of the texts, slice by slice; those across a cut belong to the later slice."""
    ends = offsets_of(texts)
    size = int(ends[-1] - ends[0])
    if not size:
        return
    data, starts = np.frombuffer(texts.buffers()[2], np.uint8, size, int(ends[0])), ends[:-1] - ends[0]
    letters, text = np.empty(0, np.uint16), np.empty(0, np.int64)
    low = 0
    while low < size:
        high = min(low + SLICE_BYTES, size)
        while high < size and data[high] & 0xC0 == 0x80:
            high += 1
        part = data[low:high]
        points = np.frombuffer(part.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
        first, last = np.searchsorted(starts, [low, high])
        begin = np.append(0, np.cumsum((part & 0xC0) != 0x80))[starts[first:last] - low]
        added = np.insert(_letters()[points], begin, 0)
        gaps = begin + np.arange(last - first)
        owner = np.zeros(len(added), np.int64)
        owner[gaps] = 1
        owner = np.cumsum(owner) + (first - 1)
        keep = added > 0
        keep[1:] |= added[:-1] > 0
        keep[0] |= len(letters) > 0 and letters[-1] > 0
        keep[gaps] = True
        known = len(letters)
        letters, text = np.append(letters, added[keep]), np.append(text, owner[keep])
        yield _joined(letters.astype(np.uint64), text, labels[text] << _WIDE, known)
        letters, text, low = letters[-2:], text[-2:], high


def _joined(letters: np.ndarray, text: np.ndarray, top: np.ndarray, known: int) -> np.ndarray:
    """N-grams that end after the first ``known`` letters, at most two, each below its text's label."""
    two = letters[:-1] << np.uint64(16) | letters[1:]
    three = two[:-1] << np.uint64(16) | letters[2:]
    inside = text[:-1] == text[1:]
    within = inside[:-1] & inside[1:]
    inside[:max(known - 1, 0)] = False
    one = letters > 0
    one[:known] = False
    return np.concatenate([(top | letters)[one], (top[:-1] | two)[inside], (top[:-2] | three)[within]])


@dataclass
class LanguageProfiles:
    """Known languages; n-grams in ascending order with their rank in each language's profile."""

    languages: list[str]
    grams: np.ndarray
    ranks: np.ndarray

    def identify(self, texts: pa.Array) -> list[pa.Array]:
        """Language and score of each text."""
        text, gram, count = ngrams(texts, np.arange(len(texts)))
        order = np.lexsort((gram, -count, text))
        text, gram = text[order], gram[order]
        rank = np.arange(len(text)) - np.searchsorted(text, text)
        top = rank < PROFILE_SIZE
        text, gram, rank = text[top], gram[top], rank[top]
        size = np.bincount(text, minlength=len(texts))
        if not self.languages:
            return [pa.array([UNDETERMINED] * len(texts)), pa.array(np.zeros(len(texts)))]
        at = np.minimum(np.searchsorted(self.grams, gram), len(self.grams) - 1)
        known = self.grams[at] == gram
        distance = np.empty((len(self.languages), len(texts)))
        for i, ranks in enumerate(self.ranks):
            apart = np.where(known, np.minimum(np.abs(ranks[at] - rank), PROFILE_SIZE), PROFILE_SIZE)
            distance[i] = np.bincount(text, apart, minlength=len(texts))
        best = distance.argmin(axis=0)
        score = 1 - distance.min(axis=0) / np.maximum(size * PROFILE_SIZE, 1)
        names = np.array([*self.languages, UNDETERMINED], object)
        return [pa.array(names[np.where(size > 0, best, -1)], pa.string()), pa.array(np.where(size > 0, score, 0.0))]


def learn_profiles(docs: DataFrame, *, text: str = "text", language: str = "lang") -> LanguageProfiles:
    """Profiles of all languages that label ``docs``, from the n-grams of every labelled text.

    Rows with a NULL text or language teach nothing.  Only the profiles themselves, ``PROFILE_SIZE``
    n-grams a language, reach the driver.
    """
    labelled = docs.select(F.col(f"`{language}`").alias("language"), F.col(f"`{text}`").alias("text")).dropna()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = batch.column(0).dictionary_encode()
            label, texts = np.asarray(names.indices), texts_of(batch.column(1))
            for low, high in pieces(texts):
                own, gram, n = ngrams(texts.slice(low, high - low), label[low:high])
                yield pa.RecordBatch.from_arrays([names.dictionary.take(pa.array(own)).cast(pa.string()),
                                                  pa.array(gram.view(np.int64)), pa.array(n)],
                                                 names=["language", "gram", "n"])

    counts = (labelled.mapInArrow(count, "language string, gram bigint, n bigint")
              .groupBy("language", "gram").agg(F.sum("n").alias("n")))
    rank = F.row_number().over(Window.partitionBy("language").orderBy(F.desc("n"), "gram"))
    top = counts.withColumn("rank", rank).where(F.col("rank") <= PROFILE_SIZE).toPandas()
    languages = sorted(top["language"].unique())
    grams = np.unique(top["gram"].to_numpy(np.int64).view(np.uint64))
    ranks = np.full((len(languages), len(grams)), 2 * PROFILE_SIZE)
    for i, name in enumerate(languages):
        own = top[top["language"] == name]
        ranks[i, np.searchsorted(grams, own["gram"].to_numpy(np.int64).view(np.uint64))] = own["rank"] - 1
    return LanguageProfiles(languages, grams, ranks)


def identify_language(docs: DataFrame, profiles: LanguageProfiles, keep: list[str], *, text: str = "text",
                      names: tuple[str, str] = ("lang_pred", "score")) -> DataFrame:
    """The ``keep`` columns of every document with its language and a score, named by ``names``.

    The score is 1 for a text whose n-grams rank exactly as in the profile and 0 for one that shares
    none with it.  NULL texts and texts without letters get ``und`` and 0, as does every text if no
    language is known.  Rows are never moved or merged.
    """
    schema = "`{}` string, `{}` double".format(*names)
    return append_columns(docs, text, keep, schema, profiles.identify, piece_bytes=SLICE_BYTES)


def in_known_language(docs: DataFrame, profiles: LanguageProfiles, *, text: str = "text", language: str = "lang") -> DataFrame:
    """The documents that are written in one of the known languages.

    Every text resembles some profile most, so its score decides: it must not lie far below the scores
    of labelled texts found to be in that language.  Short texts score otherwise than long ones, so a
    text only goes if it is too low both among all of these and among those of about its length.  NULL
    texts and texts without letters go.  Repeated rows stay or go together, and all columns keep their
    values.  Scores are written to the shared folder once, for the bounds and for the choice.
    """
    scored = identify_language(docs, profiles, docs.columns, text=text, names=("__language", "__score"))
    scored = WorkTables(docs.sparkSession, "languages").save("scored", scored.where(F.col("__language") != UNDETERMINED))
    size = F.length(F.bin(F.length(F.col(f"`{text}`"))))
    labelled = scored.where(F.col(f"`{language}`").isNotNull()).select("__language", "__score", size.alias("size"))
    quarter = F.percentile_approx("__score", [0.25, 0.75])
    fence = F.when(F.count("*") >= LEAST_TEXTS, quarter[0] - FENCE * (quarter[1] - quarter[0])).otherwise(USUAL_BOUND)
    fences = labelled.rollup("__language", "size").agg(fence.alias("fence")).where("__language is not null")
    entry = F.when(F.col("size").isNotNull(), F.struct("size", "fence"))
    bounds = fences.groupBy(F.col("__language").alias("__of")).agg(
        F.max(F.when(F.col("size").isNull(), F.col("fence"))).alias("__all"),
        F.map_from_entries(F.collect_list(entry)).alias("__by_size"))
    same_size = F.coalesce(F.try_element_at("__by_size", size), F.lit(USUAL_BOUND))
    return (scored.join(F.broadcast(bounds), F.col("__language") == F.col("__of"), "left")
            .where(F.col("__score") >= F.least(F.coalesce("__all", F.lit(USUAL_BOUND)), same_size))
            .select(*[F.col(f"`{c}`") for c in docs.columns]))
