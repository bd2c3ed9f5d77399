"""Language identification with averaged subword embeddings.

A text is the mean of the embeddings of its hashed subwords (runs of 3 and 4 bytes within and
around words); a linear softmax on top gives the languages. Both are trained together by
stochastic gradient descent in numpy on a bounded sample of labelled texts. A part of the sample
is kept apart to calibrate the model: one temperature makes scores read as probabilities, and
one threshold per language rejects texts that score lower than nearly all texts rightly
found to be in that language. Languages with few texts share a threshold from all of them.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import reliable_checkpoint

SAMPLE_DOCUMENTS, SAMPLE_CHARS = 1250, 4000  # per language; and from a random place of each text
BUCKETS, DIMENSIONS = 1 << 13, 16
EPOCHS, BATCH, RATE = 12, 64, 1.0
FALSE_REJECTION = 0.0025
UNDETERMINED = "und"

_PLAIN = bytes(b if b >= 0x80 or chr(b).isalpha() else 0x20 for b in range(256))
_PIECE = 1 << 18


def _subword_counts(text: str) -> np.ndarray:
    """How often each bucket's subwords occur. Digits, signs and repeated spaces don't count."""
    data = b" " + b" ".join(text.lower().encode().translate(_PLAIN).split()) + b" "
    counts = np.zeros(BUCKETS, np.int64)
    for i in range(0, len(data), _PIECE):
        b = np.frombuffer(data[i : i + _PIECE + 3], np.uint8).astype(np.uint32)
        three = b[:-2] | b[1:-1] << np.uint32(8) | b[2:] << np.uint32(16)
        four = three[:-1] | b[3:] << np.uint32(24)
        for runs in (three[: min(_PIECE, len(three))], four[:_PIECE] ^ np.uint32(0x5BD1E995)):
            counts += np.bincount((runs * np.uint32(0x9E3779B1)) >> np.uint32(19), minlength=BUCKETS)
    return counts


class LanguageModel(NamedTuple):
    languages: list[str]
    weights: np.ndarray  # embeddings times output layer: what one subword adds to each language
    bias: np.ndarray
    temperature: float
    thresholds: np.ndarray

    def scores(self, text: str) -> np.ndarray:
        """Calibrated probabilities of the languages for a text of any length."""
        counts = _subword_counts(text)
        return _softmax((counts @ self.weights / max(1, counts.sum()) + self.bias) / self.temperature)


def _softmax(logits: np.ndarray) -> np.ndarray:
    e = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def train(texts: Sequence[str], languages: Sequence[str], seed: int = 0) -> LanguageModel:
    """Fits a model; two in five texts of each language calibrate it. The same input gives the same model."""
    names = sorted(set(languages))
    if not names:
        return LanguageModel([], np.zeros((BUCKETS, 0)), np.zeros(0), 1.0, np.zeros(0))
    rng = np.random.default_rng(seed)
    y = np.array([names.index(x) for x in languages])
    apart = np.zeros(len(y), bool)
    for k in range(len(names)):
        own = rng.permutation(np.flatnonzero(y == k))
        apart[own[: len(own) * 2 // 5]] = True
    examples = []
    for i in np.flatnonzero(~apart):
        examples.append((texts[i], y[i]))
        start = int(rng.integers(0, max(1, len(texts[i]) - 10)))  # a short stretch too, as some texts are short
        examples.append((texts[i][start : start + int(rng.integers(10, 120))], y[i]))
    embeddings = rng.normal(0, 0.1, (BUCKETS, DIMENSIONS)).astype(np.float32)
    output, bias = rng.normal(0, 0.1, (DIMENSIONS, len(names))).astype(np.float32), np.zeros(len(names), np.float32)
    # Thousands of texts are held at once, so each takes the smallest types that lose nothing below.
    counted = [(np.flatnonzero(c).astype(np.uint16), (c[c > 0] / max(1, c.sum())).astype(np.float32), k) for c, k in ((_subword_counts(t), k) for t, k in examples)]
    for epoch in range(EPOCHS):
        rate = RATE * (1 - epoch / EPOCHS)
        order = rng.permutation(len(counted))
        for at in range(0, len(order), BATCH):
            batch = [counted[i] for i in order[at : at + BATCH]]
            x = np.zeros((len(batch), BUCKETS), np.float32)
            for row, (places, shares, _) in zip(x, batch, strict=True):
                row[places] = shares
            hidden = x @ embeddings
            error = _softmax(hidden @ output + bias)
            error[np.arange(len(batch)), [k for _, _, k in batch]] -= 1
            error /= len(batch)
            # A subword has a small share of a text, so embeddings take longer steps.
            step = x.T @ (error @ output.T)
            output -= rate * (hidden.T @ error)
            bias -= rate * error.sum(axis=0)
            embeddings -= rate * 400 * step
    model = LanguageModel(names, (embeddings @ output).astype(np.float64), bias.astype(np.float64), 1.0, np.zeros(len(names)))
    return _calibrated(model, [texts[i] for i in np.flatnonzero(apart)], y[apart])


def _calibrated(model: LanguageModel, texts: list[str], y: np.ndarray) -> LanguageModel:
    """Sets the temperature with the best likelihood and each language's threshold.

    A language with too few texts for a threshold of its own gets that of all languages'
    texts together, but none that would reject one of its own. If all together are too few
    (under 399), such a language rejects nothing.
    """
    if not texts:
        return model
    logits = np.log(np.array([model.scores(t) for t in texts]) + 1e-300)
    loss = lambda t: -np.log(_softmax(logits / t)[np.arange(len(y)), y] + 1e-12).mean()
    temperature = min(np.geomspace(0.1, 10, 41), key=loss)
    scores = _softmax(logits / temperature)
    right = scores.argmax(axis=1) == y  # labels have errors, and those would pull thresholds to zero
    lowest = lambda found: found[rank - 1] if (rank := int(FALSE_REJECTION * (len(found) + 1))) else None
    common = lowest(np.sort(scores.max(axis=1)[right])) or 0.0
    thresholds = np.zeros(len(model.languages))
    for k in range(len(thresholds)):
        own = np.sort(scores[right & (y == k), k])
        thresholds[k] = lowest(own) or min([common, *own[:1]])
    return model._replace(temperature=float(temperature), thresholds=thresholds)


def learn_languages(labelled: DataFrame) -> LanguageModel:
    """Trains on up to ``SAMPLE_DOCUMENTS`` texts of each language of ``labelled`` (doc_id, text, lang).

    Rows are drawn by a hash of their doc_id, so reruns draw the same ones. Of each text up to
    ``SAMPLE_CHARS`` characters from a hashed place are used. Rows with a null are left out, and rows that share
    doc_id and lang give one text.
    """
    known = labelled.filter("lang IS NOT NULL AND doc_id IS NOT NULL AND text IS NOT NULL").select("doc_id", "lang").distinct()
    counts = reliable_checkpoint(known.groupBy("lang").agg(F.count(F.lit(1)).alias("documents")))
    # About twice the sample passes a limit on the hash where the rows are read, so that a
    # frequent language never meets in one task; the exact sample is ranked from those.
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40))
    early = place.cast("double") * F.col("documents") < float(2 * SAMPLE_DOCUMENTS << 40)
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(place, "doc_id"))
    drawn = known.join(counts, "lang").filter(early).withColumn("rank", rank).filter(F.col("rank") <= SAMPLE_DOCUMENTS)
    start = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.greatest(F.lit(1), F.length("text") - SAMPLE_CHARS)).cast("int") + 1
    texts = labelled.filter("text IS NOT NULL").join(F.broadcast(drawn.select("doc_id", "lang")), ["doc_id", "lang"], "left_semi")
    texts = texts.groupBy("doc_id", "lang").agg(F.min(F.substring("text", start, F.lit(SAMPLE_CHARS))).alias("text"))
    rows = sorted((row.lang, row.text) for row in texts.toLocalIterator())
    return train([text for _, text in rows], [lang for lang, _ in rows])


def language_column(model: LanguageModel, text: str | Column = "text") -> Column:
    """A struct (lang_pred, score, rejected) for each whole text.

    A text that is null or has no letter is ``und`` with score 0 and is rejected; so is every
    text if the model has learned no language.
    """

    @F.arrow_udf("lang_pred string, score double, rejected boolean")
    def predict(texts: pa.Array) -> pa.Array:
        rows = []
        for text in texts:
            whole = text.as_py() or ""
            if not model.languages or not any(map(str.isalpha, whole)):
                rows.append((UNDETERMINED, 0.0, True))
                continue
            scores = model.scores(whole)
            k = int(scores.argmax())
            rows.append((model.languages[k], float(scores[k]), bool(scores[k] < model.thresholds[k])))
        columns = zip(*rows, strict=True) if rows else [()] * 3
        return pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.float64(), pa.bool_()), strict=True)], ["lang_pred", "score", "rejected"])

    return predict(text)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """(doc_id, lang_pred, score, rejected) for every row of ``docs`` (doc_id, text)."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), language_column(model).alias("found")).select("doc_id", "found.*")


def drop_unidentified(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` without the texts that the model rejects, all columns unchanged."""
    return docs.filter(~language_column(model)["rejected"])
