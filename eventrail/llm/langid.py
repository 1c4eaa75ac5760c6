"""Language of a text by a small convolutional network over its bytes.

Bytes are embedded, filters of several widths slide over them, and each
filter's largest response in a window goes into a softmax over the languages.
The network is trained with numpy on windows of labelled texts. A text is cut
into windows of a fixed length that cover all of it, and its languages'
scores are the mean over its windows.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventrail.llm.common import besides, quoted

UNDETERMINED = "und"
WINDOW_BYTES = 256
WIDTHS = (2, 3, 4)
FILTERS = 16  # of each width
EMBEDDING = 8
SAMPLES_PER_LANGUAGE = 1_200
SAMPLED_PARTS = 64  # of each language, ranked apart first
EPOCHS = 8
BATCH = 128  # windows computed at once

_PLAIN_LETTER = re.compile(r"[A-Za-z]")


def _has_letter(text: str) -> bool:
    return bool(_PLAIN_LETTER.search(text)) or any(map(str.isalpha, text))


def windows(text: bytes, at: int = 0, count: int | None = None):
    """Lower-cased windows of ``text`` from number ``at``, as rows of bytes padded with zeros.

    Neighbours overlap by the widest filter less one, so that every byte
    sequence a filter can see lies whole in some window.
    """
    import numpy as np

    step = WINDOW_BYTES - max(WIDTHS) + 1
    total = max(1, -(-(len(text) - max(WIDTHS) + 1) // step))
    count = total - at if count is None else min(count, total - at)
    part = text[at * step:(at + count - 1) * step + WINDOW_BYTES].lower()
    padded = np.zeros((count - 1) * step + WINDOW_BYTES, dtype=np.uint8)
    padded[:len(part)] = np.frombuffer(part, dtype=np.uint8)
    return np.lib.stride_tricks.sliding_window_view(padded, WINDOW_BYTES)[::step]


@dataclass
class ByteNetwork:
    """Weights of a trained network and the languages it tells apart."""

    languages: list[str]
    embedding: object
    filters: list
    dense: object
    bias: object

    def pooled(self, rows, keep: bool = False):
        """Largest response of each filter per window; with ``keep``, also where it was."""
        import numpy as np

        embedded = self.embedding[rows]
        top, seen = [], []
        for width, weights in zip(WIDTHS, self.filters):
            spans = np.lib.stride_tricks.sliding_window_view(embedded, width, axis=1)
            spans = spans.swapaxes(2, 3).reshape(len(rows), -1, width * EMBEDDING)
            response = spans @ weights
            if keep:
                where = response.argmax(axis=1)
                each = np.arange(len(rows))[:, None]
                top.append(response[each, where, np.arange(FILTERS)])
                seen.append((where, spans[each, where]))
            else:
                top.append(response.max(axis=1))
        return np.maximum(np.concatenate(top, axis=1), 0), seen

    def window_scores(self, rows):
        """Softmax over the languages for each window."""
        import numpy as np

        out = self.pooled(rows)[0] @ self.dense + self.bias
        out = np.exp(out - out.max(axis=1, keepdims=True))
        return out / out.sum(axis=1, keepdims=True)

    def classify(self, texts: list[str | None]) -> list[tuple[str, float]]:
        """(language, score) of each text; ``und`` with score 0 for null or without a letter."""
        import numpy as np

        total = np.zeros((len(texts), len(self.languages)))
        count = np.ones(len(texts))
        rows, owner, held = [], [], 0

        def flush():
            nonlocal rows, owner, held
            if rows:
                scores = self.window_scores(np.concatenate(rows))
                np.add.at(total, np.concatenate(owner), scores)
            rows, owner, held = [], [], 0

        known = [t is not None and _has_letter(t) for t in texts]
        for i, text in enumerate(texts):
            if not known[i]:
                continue
            raw, at = text.encode("utf-8", "replace"), 0
            while True:
                part = windows(raw, at, BATCH - held)
                rows.append(part)
                owner.append(np.full(len(part), i))
                at, held = at + len(part), held + len(part)
                if held < BATCH:
                    break
                flush()
                if len(raw) <= at * (WINDOW_BYTES - max(WIDTHS) + 1) + max(WIDTHS) - 1:
                    break
            count[i] = max(1, at)
        flush()
        best = total.argmax(axis=1)
        return [(self.languages[b], min(1.0, float(total[i, b] / count[i]))) if known[i]
                else (UNDETERMINED, 0.0) for i, b in enumerate(best)]


def train(snippets: list[bytes], labels: list[str], seed: int = 7) -> ByteNetwork:
    """Fit a network by Adam on one window of each snippet; the same input gives the same weights."""
    import numpy as np

    languages = sorted(set(labels))
    rng = np.random.default_rng(seed)
    wanted = np.array([languages.index(x) for x in labels])
    rows = np.concatenate([windows(s, 0, 1) for s in snippets])
    shapes = [(256, EMBEDDING), *[(w * EMBEDDING, FILTERS) for w in WIDTHS],
              (FILTERS * len(WIDTHS), len(languages))]
    weights = [rng.normal(0, (2 / shape[0]) ** 0.5 if k else 0.5, shape).astype(np.float32)
               for k, shape in enumerate(shapes)] + [np.zeros(len(languages), np.float32)]
    weights[0][0] = 0  # padding
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in weights]
    step = 0
    for epoch in range(EPOCHS):
        order = rng.permutation(len(rows))
        for at in range(0, len(order), BATCH // 2):
            pick = order[at:at + BATCH // 2]
            batch = rows[pick].copy()
            # Short texts occur too, so some windows are cut short.
            short = rng.random(len(pick)) < 0.3
            length = np.where(short, rng.integers(12, WINDOW_BYTES, len(pick)), WINDOW_BYTES)
            batch[np.arange(WINDOW_BYTES) >= length[:, None]] = 0
            net = ByteNetwork(languages, weights[0], weights[1:-2], weights[-2], weights[-1])
            pooled, seen = net.pooled(batch, keep=True)
            out = pooled @ net.dense + net.bias
            out = np.exp(out - out.max(axis=1, keepdims=True))
            out /= out.sum(axis=1, keepdims=True)
            out[np.arange(len(pick)), wanted[pick]] -= 1
            out /= len(pick)
            back = (out @ net.dense.T) * (pooled > 0)
            grads = [np.zeros_like(weights[0])]
            for k, (width, (where, spans)) in enumerate(zip(WIDTHS, seen)):
                g = back[:, k * FILTERS:(k + 1) * FILTERS]
                grads.append(np.einsum("bf,bfe->ef", g, spans))
                to_bytes = np.einsum("bf,ef->bfe", g, net.filters[k]).reshape(*g.shape, width, -1)
                for j in range(width):
                    np.add.at(grads[0], batch[np.arange(len(pick))[:, None], where + j],
                              to_bytes[:, :, j])
            grads[0][0] = 0
            grads += [pooled.T @ out, out.sum(axis=0)]
            step += 1
            for w, g, (m, v) in zip(weights, grads, moments):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                w -= 0.004 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    return ByteNetwork(languages, weights[0], weights[1:-2], weights[-2], weights[-1])


def training_sample(labelled: DataFrame, per_language: int = SAMPLES_PER_LANGUAGE) -> DataFrame:
    """Up to ``per_language`` snippets of one window for each language, (text, lang).

    ``labelled`` has doc_id, text and lang. Rows without text, letters or
    language are left out. Which texts are taken, and from where in a text,
    follows from hashes, so repeated runs train on the same snippets.
    """
    spread = F.xxhash64("doc_id", "text")
    start = F.pmod(spread, F.greatest(F.length("text") - WINDOW_BYTES // 2, F.lit(1))) + 1

    def first(rows: DataFrame, *group: str | Column) -> DataFrame:
        rank = F.row_number().over(Window.partitionBy(*group).orderBy("order", "text"))
        return rows.withColumn("rank", rank).where(F.col("rank") <= per_language)

    snippets = (labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
                .select("lang", F.substring("text", start, F.lit(WINDOW_BYTES)).alias("text"),
                        F.xxhash64(F.lit("sample"), spread).alias("order")))
    # The first of a language are among the first of its parts, so that no task ranks all of it.
    part = F.pmod(F.xxhash64("order"), F.lit(SAMPLED_PARTS))
    return (first(first(snippets, "lang", part), "lang")
            .orderBy("lang", "rank").select("text", "lang"))


def fit(labelled: DataFrame, per_language: int = SAMPLES_PER_LANGUAGE) -> ByteNetwork | None:
    """A network trained on a bounded sample of ``labelled``; None if nothing is labelled."""
    rows = training_sample(labelled, per_language).collect()
    if not rows:
        return None
    return train([r.text.encode("utf-8") for r in rows], [r.lang for r in rows])


def identify(docs: DataFrame, network: ByteNetwork | None, keep_text: bool = False) -> DataFrame:
    """``docs`` with lang_pred and score, and without text unless ``keep_text``.

    Null texts and texts without a letter get ``und`` and 0; so does every
    text when there is no network. Columns of these names are replaced.
    """
    others = besides(docs, "lang_pred", "score", *([] if keep_text else ["text"]))
    schema = docs.select(*quoted(others), F.lit("").alias("lang_pred"),
                         F.lit(0.0).alias("score")).schema
    shared = docs.sparkSession.sparkContext.broadcast(network)

    def predict(batches):
        import pyarrow as pa

        net = shared.value
        for batch in batches:
            texts = batch.column("text").to_pylist()
            found = net.classify(texts) if net else [(UNDETERMINED, 0.0)] * len(texts)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in others), pa.array([f[0] for f in found], pa.string()),
                 pa.array([f[1] for f in found], pa.float64())],
                names=[*others, "lang_pred", "score"])

    read = quoted(besides(docs, "lang_pred", "score"))
    return docs.select(*read).mapInArrow(predict, schema)


def held_out(doc_id: Column, folds: int = 5) -> Column:
    """True for the part of documents that training leaves out: a fifth, by checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == 0, F.lit(False))
