"""Secrets in documents: fixed patterns, and a character network for what they miss.

Every long run of key characters is a candidate.  A small convolutional network, in
numpy, reads the candidate and the text around it.  It is trained on labelled findings,
its scores are calibrated on findings it has not seen, and its threshold is the highest
that still keeps the asked recall among those.  Where one task cannot hold all findings,
shares of them train copies of the network, whose weights are averaged after each turn.
"""

from __future__ import annotations

import re
import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.operators.numbering import number_rows
from keelson.session import written

#: Pattern, and the least length of its last group (or of the whole match), by kind.
PATTERNS = {
    "assign": (r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6),
    "access": (r"AKIA[A-Z0-9]{16,}", 20),
    "hex": (r"[0-9a-f]{24,}", 24),
}
#: Kind of the spans that the network adds.
LEARNED = "learned"
KINDS = (*PATTERNS, LEARNED)

_COMPILED = {kind: (re.compile(pattern, re.ASCII), least) for kind, (pattern, least) in PATTERNS.items()}
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{16,}")

_KEY_BYTES = np.frombuffer((string.ascii_letters + string.digits).encode(), np.uint8)

#: Characters the network sees of each window: text before the candidate, then the candidate.
BEFORE, WINDOW = 24, 64
WIDTH, FILTERS, CHARACTERS = 5, 24, 128
#: At most about so many findings of each label train together; more are dealt to shares.
TRAINING_FINDINGS = 20_000
#: Times that shares train and average their weights.
TURNS = 3
#: Steps to a unit of raw score in which held-out findings of all shares are counted.
STEPS = 256


def pattern_spans(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of each pattern's matches, leftmost and not overlapping within a kind."""
    found = []
    lower = text.lower()
    for kind, (pattern, least) in _COMPILED.items():
        if kind == "assign" and not any(word in lower for word in ("passw", "secret", "token", "api")):
            continue  # the search itself is slow
        for match in pattern.finditer(text):
            if len(match[match.lastindex or 0]) >= least:
                found.append((match.start(), match.end(), kind))
    return sorted(found, key=lambda x: (x[0], KINDS.index(x[2])))


def candidates(text: str) -> list[tuple[int, int]]:
    """Runs of 16 or more key characters."""
    return [match.span() for match in _CANDIDATE.finditer(text)]


def windows(text: str, span: tuple[int, int]) -> list[bytes]:
    """The candidate and the text before it, in as many overlapping windows as it needs."""
    start, end = span
    step = WINDOW - BEFORE
    parts = (text[max(0, at - BEFORE) : at].rjust(BEFORE) + text[at : at + step] for at in range(start, end, step))
    return [part.ljust(WINDOW).encode("ascii", "replace") for part in parts]


class Network(NamedTuple):
    """One convolution over characters, the largest value of each filter, and a logistic output."""

    filters: np.ndarray  # width, character, filter
    bias: np.ndarray
    output: np.ndarray
    offset: np.ndarray
    scale: float = 1.0  # calibration of the raw score
    shift: float = 0.0
    threshold: float = 0.5
    precision: float = 0.0  # share of secrets among the held-out findings above the threshold

    def _pooled(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        ids = np.frombuffer(b"".join(texts), np.uint8).reshape(-1, WINDOW)
        places = WINDOW - WIDTH + 1
        found = sum(self.filters[k][ids[:, k : k + places]] for k in range(WIDTH)) + self.bias
        best = found.argmax(axis=1)
        return ids, best, np.maximum(np.take_along_axis(found, best[:, None], axis=1)[:, 0], 0)

    def raw(self, texts: list[bytes]) -> np.ndarray:
        parts = [self._pooled(texts[i : i + 1024])[2] @ self.output + self.offset for i in range(0, len(texts), 1024)]
        return np.concatenate([np.empty(0), *parts])

    def probability(self, texts: list[bytes]) -> np.ndarray:
        return self.calibrated(self.raw(texts))

    def calibrated(self, raw: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.scale * raw + self.shift, -30, 30)))


def _untrained() -> Network:
    random = np.random.default_rng(0)
    return Network(
        random.normal(0, 0.1, (WIDTH, CHARACTERS, FILTERS)), np.zeros(FILTERS), random.normal(0, 0.1, FILTERS), np.zeros(1)
    )


def _fit(
    texts: list[bytes], labels: np.ndarray, net: Network | None = None, rounds: int = 1200, turn: int = 0, batch: int = 128, rate: float = 0.01
) -> Network:
    """Weights by Adam on batches with as many findings of either label, from those of ``net``; at least until all were seen."""
    random = np.random.default_rng(turn)
    weights = [w.copy() for w in (net or _untrained())[:4]]
    moments = [[np.zeros_like(w), np.zeros_like(w)] for w in weights]
    sides = [np.flatnonzero(labels == label) for label in (0, 1)]
    rounds = max(rounds, *(-(-len(side) // (batch // 2)) for side in sides))
    drawn = np.concatenate([np.resize(random.permutation(side), (rounds, batch // 2)) for side in sides], axis=1)
    for step, rows in enumerate(drawn, 1):
        net = Network(*weights)
        ids, best, pooled = net._pooled([texts[i] for i in rows])
        error = (1 / (1 + np.exp(-(pooled @ net.output + net.offset))) - labels[rows]) / batch
        back = error[:, None] * net.output * (pooled > 0)
        filters = np.zeros_like(net.filters)
        for k in range(WIDTH):
            seen = np.take_along_axis(ids, best + k, axis=1)
            np.add.at(filters[k], (seen, np.arange(FILTERS)[None, :]), back)
        for w, moment, slope in zip(weights, moments, (filters, back.sum(0), pooled.T @ error, error.sum(keepdims=True)), strict=True):
            moment[0] += 0.1 * (slope - moment[0])
            moment[1] += 0.001 * (slope**2 - moment[1])
            w -= rate * (moment[0] / (1 - 0.9**step)) / (np.sqrt(moment[1] / (1 - 0.999**step)) + 1e-8)
    return Network(*weights)


def _varied(texts: list[bytes], labels: np.ndarray) -> tuple[list[bytes], np.ndarray]:
    """The findings, again without the text before them, and the secrets as other keys in ordinary text.

    So the network learns how keys look, not only which words introduce those that patterns know.
    """
    random = np.random.default_rng(1)
    rows = np.frombuffer(b"".join(texts), np.uint8).reshape(-1, WINDOW)
    alone = rows.copy()
    alone[:, :BEFORE] = 32
    other = alone[labels == 1]
    other = np.where(other == 32, other, random.choice(_KEY_BYTES, other.shape))
    other[:, :BEFORE] = random.choice(rows[labels == 0, :BEFORE], len(other))
    more = [row.tobytes() for row in (*alone, *other)]
    return [*texts, *more], np.concatenate([labels, labels, np.ones(len(other), np.int64)])


def train_network(texts: list[bytes], labels: list[bool], recall: float = 0.98) -> Network | None:
    """Fit on four fifths of the findings and their variants; calibrate and set the threshold on the rest.

    The threshold is the highest that keeps ``recall`` of the held-out secrets; ``precision`` tells
    what that costs.  None without at least ten findings of each label: pass a network trained on
    another corpus to :func:`secret_spans` then.
    """
    known = np.array(labels, np.int64)
    if min(known.sum(), len(known) - known.sum()) < 10:
        return None
    held = np.zeros(len(known), bool)
    for label in (0, 1):
        held[np.flatnonzero(known == label)[::5]] = True
    net = _fit(*_varied([t for t, h in zip(texts, held, strict=True) if not h], known[~held]))
    checked, truth = _varied([t for t, h in zip(texts, held, strict=True) if h], known[held])
    return _calibrated(net, net.raw(checked), truth, np.ones(len(truth)), recall)


def _calibrated(net: Network, raw: np.ndarray, truth: np.ndarray, weights: np.ndarray, recall: float) -> Network:
    """``net`` with its calibration and threshold from raw scores of held-out findings, each counted ``weights`` times."""
    share = weights / weights.sum()
    scale, shift = 1.0, 0.0
    for _ in range(500):  # logistic regression on the raw score, held to a positive slope
        error = share * (1 / (1 + np.exp(-np.clip(scale * raw + shift, -30, 30))) - truth)
        scale, shift = max(0.05, scale - 0.1 * float((error * raw).sum())), shift - 0.1 * float(error.sum())
    net = net._replace(scale=scale, shift=shift)
    scores = net.calibrated(raw)
    order = np.argsort(scores)
    order = order[truth[order] == 1]
    below = np.cumsum(weights[order])
    threshold = float(scores[order][np.searchsorted(below, (1 - recall) * below[-1], side="right")])
    above = scores >= threshold
    return net._replace(threshold=threshold, precision=float((weights * truth)[above].sum() / weights[above].sum()))


def labelled_findings(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Every candidate's first ``window`` with its label: ``secret`` where a pattern's match overlaps it."""

    def find(texts: pa.Array) -> pa.Array:
        rows = []
        for text in texts.to_pylist():
            runs = candidates(text or "")
            spans = pattern_spans(text) if runs else []
            known = {*_free(runs, spans)}
            rows.append([{"window": windows(text, x)[0], "secret": x not in known} for x in runs])
        return pa.array(rows, pa.list_(pa.struct([("window", pa.binary()), ("secret", pa.bool_())])))

    kind = "array<struct<window:binary,secret:boolean>>"
    return docs.select(F.inline(F.arrow_udf(find, kind).asNondeterministic()(F.col(text_col))))


def _free(runs: list[tuple[int, int]], spans: list[tuple[int, int, str]]) -> list[tuple[int, int]]:
    """The runs, given in order, that no span overlaps."""
    free, ahead, covered = [], sorted(spans, reverse=True), 0
    for start, end in runs:
        while ahead and ahead[-1][0] < end:
            covered = max(covered, ahead.pop()[1])
        if covered <= start:
            free.append((start, end))
    return free


def network_from(findings: DataFrame, recall: float = 0.98) -> Network | None:
    """Network trained, calibrated and given its threshold on all ``findings`` (``window``, ``secret``), as :func:`train_network` does."""
    findings = written(findings, "findings")
    counts = {row["secret"]: row["count"] for row in findings.groupBy("secret").count().collect()}
    if min(counts.get(label, 0) for label in (True, False)) < 10:
        return None
    if max(counts.values()) <= TRAINING_FINDINGS:
        rows = findings.collect()
        return train_network([bytes(row["window"]) for row in rows], [row["secret"] for row in rows], recall)
    groups = {label: -(-n // TRAINING_FINDINGS) for label, n in counts.items()}
    shares = written(_shares(findings, groups), "finding-shares")
    net = _untrained()
    for turn in range(TURNS):
        net = _averaged(shares, net, turn)
    scores = _held_scores(shares, net).groupBy("step", "secret").agg(F.sum("n").alias("n")).toArrow().sort_by([("step", "ascending"), ("secret", "ascending")])
    truth = scores["secret"].to_numpy().astype(np.int64)
    # Findings that stand in several shares count once.
    weights = scores["n"].to_numpy() * np.where(truth == 1, groups[True], groups[False]) / max(groups.values())
    return _calibrated(net, scores["step"].to_numpy() / STEPS, truth, weights, recall)


def _shares(findings: DataFrame, groups: dict[bool, int]) -> DataFrame:
    """All findings by ``share``, every fifth of each label ``held`` out.

    Each label is dealt to its number of ``groups``; one with fewer lends each of them to several shares.
    """
    number = number_rows(findings.withColumn("mixed", F.rand(7)), ["mixed"], ["secret"], "number", start=0)
    own = F.when(F.col("secret"), groups[True]).otherwise(groups[False]).cast("long")
    first = F.pmod(F.floor(F.col("number") / 5), own)
    share = F.explode(F.sequence(first, F.lit(max(groups.values()) - 1).cast("long"), own))
    return number.select("window", "secret", "number", (F.col("number") % 5 == 0).alias("held"), share.alias("share"))


def _findings_of(rows: pa.Table) -> tuple[list[bytes], np.ndarray]:
    rows = rows.sort_by([("number", "ascending"), ("secret", "ascending")])
    return _varied(rows["window"].to_pylist(), rows["secret"].to_numpy().astype(np.int64))


def _averaged(shares: DataFrame, net: Network, turn: int) -> Network:
    """The mean of ``net``'s weights after each share trained its own copy."""

    def train(rows: pa.Table) -> pa.Table:
        own = _fit(*_findings_of(rows), net, 1, turn)
        return pa.table({"share": rows["share"][:1], "weights": [np.concatenate([w.ravel() for w in own[:4]]).tobytes()]})

    found = shares.where("not held").groupBy("share").applyInArrow(train, "share long, weights binary").toArrow().sort_by("share")
    mean = np.mean([np.frombuffer(x) for x in found["weights"].to_pylist()], axis=0)
    edges = np.cumsum([w.size for w in net[:4]])[:-1]
    return Network(*(new.reshape(old.shape) for new, old in zip(np.split(mean, edges), net[:4], strict=True)))


def _held_scores(shares: DataFrame, net: Network) -> DataFrame:
    """Number of held-out findings and variants by label and raw score, in steps rounded down."""

    def score(rows: pa.Table) -> pa.Table:
        texts, truth = _findings_of(rows)
        steps = np.floor(net.raw(texts) * STEPS).astype(np.int64)
        found, counts = np.unique(np.stack([steps, truth]), axis=1, return_counts=True)
        return pa.table({"step": found[0], "secret": found[1] == 1, "n": counts})

    return shares.where("held").groupBy("share").applyInArrow(score, "step long, secret boolean, n long")


def secret_spans(text: Column, network: Network | None) -> Column:
    """Array of structs (``kind``, ``start``, ``end``) of a text's secrets, by start and then kind.

    Offsets are code points, ends exclusive.  The network's spans are candidates that no
    pattern's match overlaps.  Null and empty texts have none.
    """

    def find(texts: pa.Array) -> pa.Array:
        rows, asked = [], []
        for number, text in enumerate(texts.to_pylist()):
            spans = pattern_spans(text or "")
            rows.append(spans)
            if network:
                free = _free(candidates(text or ""), spans)
                asked += [(number, x, window) for x in free for window in windows(text, x)]
        if asked:
            scores = network.probability([window for _, _, window in asked])
            added = {(n, x) for (n, x, _), score in zip(asked, scores, strict=True) if score >= network.threshold}
            for number, (start, end) in added:
                rows[number].append((start, end, LEARNED))
        spans = [
            [{"kind": kind, "start": a, "end": b} for a, b, kind in sorted(row, key=lambda x: (x[0], KINDS.index(x[2])))]
            for row in rows
        ]
        return pa.array(spans, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])))

    return F.arrow_udf(find, "array<struct<kind:string,start:long,end:long>>").asNondeterministic()(text)


def masked(text: Column, spans: Column, mask: str = "[secret]") -> Column:
    """``text`` with each stretch that spans cover replaced by ``mask``."""

    def hide(texts: pa.Array, found: pa.Array) -> pa.Array:
        rows = []
        for whole, own in zip(texts.to_pylist(), found.to_pylist(), strict=True):
            parts, done = [], 0
            for span in own or []:
                if span["start"] >= done:
                    parts += [whole[done : span["start"]], mask]
                done = max(done, span["end"])
            rows.append(whole if not own else "".join([*parts, whole[done:]]))
        return pa.array(rows, pa.string())

    return F.when(F.size(spans) > 0, F.arrow_udf(hide, "string")(text, spans)).otherwise(text)


def _number_of(spans: str, kind: str) -> Column:
    return F.size(F.filter(spans, lambda x: x.kind == kind)).cast("long").alias(f"n_{kind}")


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x.kind, x.start, x.end)), ",")


def documents_with_secrets(spark, data_dir: str) -> DataFrame:
    """Per document, counts of its secrets by pattern and all spans as ``kind:start:end``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    found = docs.select("doc_id", secret_spans(F.col("text"), network_from(labelled_findings(docs))).alias("found"))
    base = F.filter("found", lambda x: x.kind != LEARNED)
    return found.select(
        "doc_id",
        *[_number_of("found", kind) for kind in PATTERNS],
        F.sha2(_listed(base).cast("binary"), 256).alias("base_sha256"),
        _listed(F.col("found")).alias("spans"),
    )
