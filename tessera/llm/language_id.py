"""Language of every word of code-switched text, by a linear-chain conditional random field.

A word's score for a language comes from its affixes, character n-grams and a lexicon; learned transitions tie
neighbouring words together. Forward-backward gives each word's probabilities, and a document gets the language that
most of its letters have.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from tessera.llm.words import read_documents

UNKNOWN = "und"
#: Training takes at most this many labelled documents of each language, and of each at most so many extracts of so many characters.
DOCS_PER_LANGUAGE, EXTRACTS, EXTRACT_CHARS = 400, 6, 1000
#: Texts ranked for each one chosen: more than one, as their number is estimated.
SPARE = 1.5
BUCKETS = 1 << 17
#: A word enters the lexicon once training has it so often.
LEXICON_LEAST = 3
REMEMBERED = 400_000
#: Words of a batch of sequences, and words of a training piece.
BATCH_WORDS, PIECE_WORDS = 1 << 17, 30
#: Longer runs of letters, as in scripts without spaces, are cut into words of this length.
WORD_LETTERS = 40
_LETTERS = re.compile(rf"[^\W\d_]{{1,{WORD_LETTERS}}}").findall


def letter_words(text: str | None) -> list[str]:
    """Lower-case runs of letters, long ones in pieces of ``WORD_LETTERS``."""
    return [w for w in _LETTERS((text or "").lower()) if w.isalpha() or any(map(str.isalpha, w))]


def features(word: str, lexicon: frozenset[str]) -> list[int]:
    """Weight-table cells of a word: affixes of up to three characters, bigrams, trigrams, and itself if in the lexicon."""
    names = [f"<{word[:n]}" for n in (1, 2, 3)] + [f"{word[-n:]}>" for n in (1, 2, 3)]
    names += [word[i:i + n] for n in (2, 3) for i in range(len(word) - n + 1)]
    names += [f"={word}"] * (word in lexicon)
    return [zlib.crc32(n.encode()) % BUCKETS for n in names]


def feature_table(words: list[str], lexicon: frozenset[str]) -> tuple[np.ndarray, np.ndarray]:
    """All cells of many words in a row, and where each word's cells start."""
    cells = [features(w, lexicon) for w in words]
    sizes = [len(c) for c in cells]
    return np.fromiter((x for c in cells for x in c), np.int64, sum(sizes)), np.cumsum([0, *sizes])[:-1]


def forward_backward(scores: np.ndarray, lengths: np.ndarray, transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Label probabilities of every word, and the expected number of each transition.

    ``scores`` has the shape (words, sequences, labels); sequences come longest first, padded at the end.
    """
    steps = len(scores)
    emit = np.exp(scores - scores.max(axis=2, keepdims=True))
    move = np.exp(transitions - transitions.max())
    alive = np.searchsorted(-lengths, -np.arange(steps), side="left")
    alpha, beta = np.zeros_like(emit), np.ones_like(emit)
    alpha[0] = emit[0] / emit[0].sum(axis=1, keepdims=True)
    for t in range(1, steps):
        now = (alpha[t - 1, :alive[t]] @ move) * emit[t, :alive[t]]
        alpha[t, :alive[t]] = now / now.sum(axis=1, keepdims=True)
    pairs = np.zeros_like(move)
    for t in range(steps - 1, 0, -1):
        ahead = beta[t, :alive[t]] * emit[t, :alive[t]]
        now = ahead @ move.T
        total = (alpha[t - 1, :alive[t]] * now).sum(axis=1, keepdims=True)
        pairs += (alpha[t - 1, :alive[t]] / total).T @ ahead * move
        beta[t - 1, :alive[t]] = now / now.sum(axis=1, keepdims=True)
    both = alpha * beta
    return both / np.maximum(both.sum(axis=2, keepdims=True), 1e-30), pairs


class WordLabeller:
    """A trained field. ``weights`` has a row for each cell and a column for each language."""

    def __init__(self, languages: list[str], weights: np.ndarray, lexicon: frozenset[str], transitions: np.ndarray):
        self.languages, self.weights, self.lexicon, self.transitions = languages, weights, lexicon, transitions
        self.known: dict[str, int] = {}
        self.scores = np.empty((0, len(languages)), np.float32)

    def _learn(self, words: list[str]) -> None:
        if len(self.known) > REMEMBERED:
            self.known, self.scores = {}, self.scores[:0]
        new = list({w for w in words if w not in self.known})
        if new:
            cells, starts = feature_table(new, self.lexicon)
            self.known |= zip(new, range(len(self.scores), len(self.scores) + len(new)), strict=True)
            self.scores = np.concatenate([self.scores, np.add.reduceat(self.weights[cells], starts, axis=0)])

    def probabilities(self, documents: list[list[str]]) -> list[np.ndarray]:
        """Language probabilities of every word; no document may be without words."""
        order = sorted(range(len(documents)), key=lambda i: -len(documents[i]))
        out: list[np.ndarray] = [self.scores[:0]] * len(documents)
        at = 0
        while at < len(order):
            group = order[at:at + max(1, BATCH_WORDS // len(documents[order[at]]))]
            at += len(group)
            words = [w for i in group for w in documents[i]]
            self._learn(words)
            lengths = np.array([len(documents[i]) for i in group])
            sequence = np.repeat(np.arange(len(group)), lengths)
            step = np.arange(len(words)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
            scores = np.zeros((lengths[0], len(group), len(self.languages)), np.float32)
            scores[step, sequence] = self.scores[np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))]
            found = forward_backward(scores, lengths, self.transitions)[0][step, sequence]
            for i, part in zip(group, np.split(found, np.cumsum(lengths)[:-1]), strict=True):
                out[i] = part
        return out


def train(texts: list[str], labels: list[str], rounds: int = 40, rate: float = 0.3, decay: float = 1e-6) -> WordLabeller:
    """Fit a field to labelled texts by gradient ascent on the likelihood of their words' languages.

    Texts are cut into pieces, and pieces of different languages are strung together, so that the transitions learn
    how text switches between languages.
    """
    languages = sorted(set(labels))
    pieces = [(words[i:i + PIECE_WORDS], languages.index(label)) for text, label in zip(texts, labels, strict=True)
              for words in [letter_words(text)] for i in range(0, len(words), PIECE_WORDS)]
    mixed = np.random.default_rng(11).permutation(len(pieces))
    strings = [[pieces[j] for j in mixed[i:i + 4]] for i in range(0, len(mixed), 4)]
    strings.sort(key=lambda s: -sum(len(words) for words, _ in s))
    counts = Counter(w for words, _ in pieces for w in words)
    lexicon = frozenset(w for w, n in counts.items() if n >= LEXICON_LEAST)
    vocabulary = {w: i for i, w in enumerate(counts)}
    weights, transitions = np.zeros((BUCKETS, len(languages)), np.float32), np.zeros((len(languages),) * 2, np.float32)
    if not vocabulary:
        return WordLabeller(languages, weights, lexicon, transitions)
    cells, starts = feature_table(list(vocabulary), lexicon)
    word_of_cell = np.repeat(np.arange(len(vocabulary)), np.diff(np.append(starts, len(cells))))

    lengths = np.array([sum(len(words) for words, _ in s) for s in strings])
    word = np.array([vocabulary[w] for s in strings for words, _ in s for w in words])
    label = np.array([k for s in strings for words, k in s for _ in words])
    sequence = np.repeat(np.arange(len(strings)), lengths)
    step = np.arange(len(word)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    truth = np.eye(len(languages), dtype=np.float32)[label]
    follows = step[1:] > 0
    seen = np.zeros_like(transitions)
    np.add.at(seen, (label[:-1][follows], label[1:][follows]), 1)
    scores = np.zeros((lengths[0], len(strings), len(languages)), np.float32)
    past, past_moves = np.full_like(weights, 1e-6), np.full_like(transitions, 1e-6)
    for _ in range(rounds):
        scores[step, sequence] = np.add.reduceat(weights[cells], starts, axis=0)[word]
        found, pairs = forward_backward(scores, lengths, transitions)
        miss = truth - found[step, sequence]
        by_word = np.stack([np.bincount(word, miss[:, k], len(vocabulary)) for k in range(len(languages))], axis=1)
        slope = np.stack([np.bincount(cells, by_word[word_of_cell, k], BUCKETS) for k in range(len(languages))], axis=1)
        slope -= decay * len(word) * weights
        past += slope ** 2
        weights += (rate * slope / np.sqrt(past)).astype(np.float32)
        turn = seen - pairs - decay * len(word) * transitions
        past_moves += turn ** 2
        transitions += (rate * turn / np.sqrt(past_moves)).astype(np.float32)
    return WordLabeller(languages, weights, lexicon, transitions)


def extracts(text: Column, seed: Column) -> Column:
    """A text of bounded length: short ones whole, of longer ones the extracts whose places have the least hashes."""
    places = F.sequence(F.lit(0), F.floor((F.length(text) - 1) / EXTRACT_CHARS).cast("int"))
    ranked = F.array_sort(F.transform(places, lambda i: F.struct(F.xxhash64(seed, i).alias("hash"), i.alias("place"))))
    chosen = F.transform(F.slice(ranked, 1, EXTRACTS), lambda x: F.substring(text, x["place"] * EXTRACT_CHARS + 1, F.lit(EXTRACT_CHARS)))
    return F.when(F.length(text) <= EXTRACTS * EXTRACT_CHARS, text).otherwise(F.array_join(chosen, " "))


def train_on(labelled: DataFrame, text_col: str = "text", label_col: str = "lang") -> WordLabeller:
    """Train on a bounded sample of labelled rows: ``DOCS_PER_LANGUAGE`` of each language, chosen by their texts' hash,
    and extracts of long ones.

    Copies count once. The number of texts of each language tells below which hash enough of them lie, so that only these few
    are ranked, whatever the size of the corpus.
    """
    usable = labelled.where(F.col(label_col).isNotNull() & (F.length(text_col) > 0)).select(
        F.col(text_col).alias("text"), F.col(label_col).alias("label"), F.xxhash64(text_col).alias("order"))
    share = usable.groupBy("label").agg((SPARE * DOCS_PER_LANGUAGE / F.approx_count_distinct("order", 0.02)).alias("share"))
    # One number for each language, of which the model holds a whole column of weights.
    few = usable.join(F.broadcast(share), "label").where(F.col("order") / 2.0 ** 64 + 0.5 <= F.col("share"))
    few = few.groupBy("label", "order").agg(F.first(extracts(F.col("text"), F.col("order"))).alias("text"))
    place = F.row_number().over(Window.partitionBy("label").orderBy("order"))
    rows = few.withColumn("place", place).where(F.col("place") <= DOCS_PER_LANGUAGE).toPandas()
    rows = rows.sort_values(["label", "order"])
    return train(list(rows["text"]), list(rows["label"]))


def identify(docs: DataFrame, model: WordLabeller, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Language of every text: ``id_col``, ``language``, ``score``, ``certainty``, ``n_words`` and ``n_switches``.

    ``score`` is the share of letters that the language has in expectation. ``certainty`` is the probability of each word's
    most likely language, averaged over letters: it stays high where a text switches between languages. ``n_switches`` counts
    neighbouring words with different most likely languages. Of equally likely languages the first in the alphabet wins. A null text, or one
    without letters, is ``und`` with score and certainty 0. Repeated rows are labelled each on its own; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast((model.languages, model.weights, model.lexicon, model.transitions))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        labeller = WordLabeller(*shared.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 2000):
                part = batch.slice(at, 2000)
                documents = [letter_words(t) for t in part.column(1).to_pylist()]
                full = [i for i, words in enumerate(documents) if words and labeller.languages]
                rows: list[tuple] = [(UNKNOWN, 0.0, 0.0, len(words), 0) for words in documents]
                for i, found in zip(full, labeller.probabilities([documents[i] for i in full]), strict=True):
                    letters = np.fromiter(map(len, documents[i]), np.float64, len(found))
                    share = letters @ found / letters.sum()
                    best = found.argmax(axis=1)
                    certainty = letters @ found.max(axis=1) / letters.sum()
                    rows[i] = (labeller.languages[share.argmax()], min(1.0, float(share.max())), min(1.0, float(certainty)), len(found),
                               int((best[1:] != best[:-1]).sum()))
                columns = [pa.array(c, kind) for c, kind in zip(zip(*rows, strict=True), (pa.string(), pa.float64(), pa.float64(), pa.int64(), pa.int64()), strict=True)]
                yield pa.RecordBatch.from_arrays([part.column(0), *columns], ["id", "language", "score", "certainty", "n_words", "n_switches"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col), F.col(text_col)).mapInArrow(
        run, f"id {kind}, language string, score double, certainty double, n_words bigint, n_switches bigint").withColumnRenamed("id", id_col)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document. A third of them, chosen by id, is held out of training."""
    docs = read_documents(spark, data_dir)
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    found = identify(docs, train_on(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), F.col("language").alias("lang_pred"), "score", "n_words", "n_switches")
