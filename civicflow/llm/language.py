"""Language identification with segmentation-marginalised unigrams.

Every language has a probability for each piece of a fixed public
vocabulary.  The likelihood of a word is the sum, over all ways to cut it
into pieces, of the product of the pieces' probabilities; a forward pass over
the word computes it.  Expectation maximisation fits the probabilities to
word counts of labelled documents.  A text gets the language under which its
words are likeliest, and that language's posterior probability as its score.

A text that is null or has no letter is ``und`` with score 0, as is every
text when there is nothing to learn from.  Labels that are null are not
learned from.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicflow.llm.buffers import KeyTable, padded
from civicflow.llm.text import documents, fold

UNKNOWN = "und"
DOCS_PER_LANGUAGE = 2000  # labelled documents that are learned from, about
WORDS_PER_LANGUAGE = 30_000  # their most frequent words
MIN_SCORE = 0.5
_PIECE = 7  # longest piece in bytes: it is one integer together with its length
_SPAN = 24  # a longer word is scored as several
_ROUNDS = 4
_NOT_LETTERS = r"[^A-Za-z\x{80}-\x{10FFFF}]+"


def piece_vocabulary(path: str) -> list[bytes]:
    """The pieces of a rank file (base64 and rank on each line) up to seven
    bytes long; single bytes are among them, so every word can be cut."""
    with open(path, "rb") as f:
        pieces = {base64.b64decode(line.split()[0]) for line in f if line.strip()}
    return sorted({p for p in pieces if len(p) <= _PIECE} | {bytes([b]) for b in range(256)})


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Lower-cased letter runs of all texts, and the n + 1 offsets."""
    texts = texts.fill_null("") if texts.null_count else texts
    bare = pc.utf8_lower(pc.replace_substring_regex(texts, _NOT_LETTERS, " "))
    lists = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(bare))
    flat, offsets = lists.flatten(), lists.offsets.to_numpy()
    offsets = offsets - offsets[0]
    empty = pc.equal(pc.binary_length(flat), 0)
    if pc.any(empty).as_py():
        keep = ~empty.to_numpy(zero_copy_only=False)
        offsets = np.append(0, np.cumsum(keep))[offsets]
        flat = flat.filter(pa.array(keep))
    return flat, offsets


class Pieces:
    """Finds the vocabulary's pieces inside words."""

    def __init__(self, vocabulary: list[bytes]):
        self.table = KeyTable(np.array([int.from_bytes(p, "big") | len(p) << 56 for p in vocabulary], np.uint64))

    def __len__(self) -> int:
        return self.table.none

    def at(self, chars: np.ndarray, end: int) -> Iterator[tuple[int, np.ndarray]]:
        """Start and piece numbers of all pieces that end at ``end``, a column
        of words of one length; the number is len(self) where there is none."""
        key = np.zeros(len(chars), np.uint64)
        for size in range(1, min(_PIECE, end) + 1):
            key |= chars[:, end - size].astype(np.uint64) << np.uint64(8 * (size - 1))
            yield end - size, self.table.find(key | np.uint64(size << 56))


def word_groups(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows and bytes of the words, by length; long words come in parts."""
    _, length = padded(words, 1)
    for n in np.unique(np.minimum(length, _SPAN)):
        rows = np.flatnonzero(length == n if n < _SPAN else length >= _SPAN)
        if n < _SPAN:
            yield rows, padded(words.take(pa.array(rows)), int(n))[0]
            continue
        for row in rows:
            word = words[row].as_py()
            word = word.encode() if isinstance(word, str) else word
            for k in range(0, len(word), _SPAN):
                yield np.array([row]), np.frombuffer(word[k:k + _SPAN], np.uint8)[None, :]


class LanguageModel:
    """Piece probabilities by language, and the words' likelihood."""

    def __init__(self, languages: list[str], pieces: Pieces, probability: np.ndarray):
        self.languages, self.pieces = languages, pieces
        self.probability = probability  # pieces + 1 rows, the last one zeros

    def forward(self, chars: np.ndarray) -> tuple[list[np.ndarray], list[list[tuple[int, np.ndarray]]]]:
        """For each prefix of the words, its likelihood by language summed
        over all segmentations, and the pieces that end there."""
        ways, found = [np.ones((len(chars), len(self.languages)))], [[]]
        for end in range(1, chars.shape[1] + 1):
            total = np.zeros_like(ways[0])
            found.append(list(self.pieces.at(chars, end)))
            for start, piece in found[-1]:
                total += ways[start] * self.probability[piece]
            ways.append(total)
        return ways, found

    def word_scores(self, words: pa.Array) -> np.ndarray:
        scores = np.zeros((len(words), len(self.languages)))
        for rows, chars in word_groups(words):
            np.add.at(scores, rows, np.log(self.forward(chars)[0][-1]))
        return scores

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        words, offsets = _words(texts)
        best, score = np.full(len(texts), -1), np.zeros(len(texts))
        if len(words) and self.languages:
            coded = words.dictionary_encode()
            each = self.word_scores(coded.dictionary)[coded.indices.to_numpy()]
            sums = np.vstack([np.zeros(each.shape[1]), np.cumsum(each, 0)])
            total = sums[offsets[1:]] - sums[offsets[:-1]]
            share = np.exp(total - total.max(1, keepdims=True))
            share /= share.sum(1, keepdims=True)
            some = np.flatnonzero(np.diff(offsets))
            ascii_letters = pc.match_substring_regex(texts, "[A-Za-z]").to_numpy(zero_copy_only=False)
            some = np.array([i for i in some if ascii_letters[i] or any(map(str.isalpha, texts[i].as_py()))], np.int64)
            best[some], score[some] = share[some].argmax(1), share[some].max(1)
        return [self.languages[b] if b >= 0 else UNKNOWN for b in best], score


def fit(languages: list[str], words: list[str], counts: np.ndarray, vocabulary: list[bytes]) -> LanguageModel:
    """Expectation maximisation over word counts (words by languages)."""
    pieces = Pieces(vocabulary)
    probability = np.full((len(pieces) + 1, len(languages)), 1 / len(pieces))
    probability[-1] = 0
    model = LanguageModel(languages, pieces, probability)
    groups = list(word_groups(pa.array(words, pa.string())))
    for _ in range(_ROUNDS if languages else 0):
        expected = np.full_like(probability, 0.1)
        for rows, chars in groups:
            ways, found = model.forward(chars)
            back = [np.zeros_like(ways[0]) for _ in ways]
            back[-1] = counts[rows] / ways[-1]
            for end in range(len(ways) - 1, 0, -1):
                for start, piece in found[end]:
                    share = back[end] * model.probability[piece]
                    back[start] += share
                    for k in range(len(languages)):
                        expected[:, k] += np.bincount(piece, ways[start][:, k] * share[:, k], len(expected))
        expected[-1] = 0
        model.probability = expected / expected.sum(0)
    return model


def learn(labelled: DataFrame, vocabulary: list[bytes], docs_per_language: int = DOCS_PER_LANGUAGE,
          words_per_language: int = WORDS_PER_LANGUAGE) -> LanguageModel:
    """Fit a model to documents with a language.  Of each language it takes
    about ``docs_per_language`` documents, chosen by a hash of their text,
    and their ``words_per_language`` most frequent words."""
    known = labelled.filter("lang is not null and text is not null").select("lang", "text")
    sizes = known.groupBy("lang").count()
    part = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) / 1_000_000
    sample = known.join(sizes, "lang").filter(part < docs_per_language / F.col("count"))
    bare = F.lower(F.regexp_replace("text", _NOT_LETTERS, " "))
    counted = (sample.select("lang", F.explode(F.split(bare, " +")).alias("word")).filter("word <> ''")
               .groupBy("lang", "word").agg(F.count("*").alias("n")))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "word")
    top = (counted.withColumn("place", F.row_number().over(order))
           .filter(F.col("place") <= words_per_language).drop("place").toPandas())
    languages, words = sorted(top["lang"].unique()), sorted(top["word"].unique())
    counts = np.zeros((len(words), len(languages)))
    counts[np.searchsorted(words, top["word"]), np.searchsorted(languages, top["lang"])] = top["n"]
    return fit(languages, words, counts, vocabulary)


def language(text: Column, model: Broadcast) -> Column:
    """``lang_pred`` and ``score`` of each text, as a struct."""
    @F.arrow_udf("lang_pred string, score double")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            best, score = model.value.predict(texts)
            yield pa.StructArray.from_arrays([pa.array(best, pa.string()), pa.array(score)], ["lang_pred", "score"])
    return predict.asNondeterministic()(text)  # so that a filter on it does not run it again


def default_vocabulary() -> list[bytes]:
    return piece_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


def keep_identified(docs: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """``docs`` without the rows that have no language: no letters, or no
    language with a posterior of ``min_score``.  The model is learned from
    the ``lang`` column of ``docs`` itself; without labels all rows stay."""
    model = learn(docs, default_vocabulary())
    if not model.languages:
        return docs
    found = language(docs["text"], docs.sparkSession.sparkContext.broadcast(model))
    return docs.filter(F.struct(found.alias("found"))["found"]["score"] >= min_score)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document.  A third of the documents, by a hash of
    their id, is held out from learning."""
    docs = documents(spark, root)
    held_out = fold(F.col("doc_id"), 3) == 1
    model = spark.sparkContext.broadcast(learn(docs.filter(~held_out), default_vocabulary()))
    return (docs.select("doc_id", held_out.alias("held_out"), language(docs["text"], model).alias("_"))
            .select("doc_id", "held_out", "_.*"))
