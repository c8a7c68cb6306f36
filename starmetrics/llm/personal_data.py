"""Personal data found by voting labelers whose reliability is estimated from the corpus itself.

Four kinds have exact definitions and are always reported: email addresses, IP addresses, payment
cards (by check digit) and phone numbers. Other strings that may identify somebody or open an
account, such as access tokens, have no such definition. Every string with a digit or an at sign is
a candidate, and several labelers vote on it: patterns, a gazetteer of words that announce private
values, and the characters around it. No candidate is labelled by hand. Expectation-maximisation
finds how reliable each labeler is from how the votes agree over the whole corpus, and a logistic
classifier learns from the resulting labels to decide on single spans.

Only counts of vote patterns reach the driver, of which there are at most ``2 ** len(VOTES)``.
Null and empty texts have no spans.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmetrics.llm.batches import map_column, quoted

#: Kinds with an exact definition, in reporting order, then what the classifier finds.
KINDS = ("email", "ip", "card", "phone", "secret")
LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
ADDRESS = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
MARKED = re.compile("[0-9@]")
#: What ends a candidate on either side.
EDGES = frozenset(" \t\n\r\v\f\"'`<>(){}[],;=|")
#: Words that announce a private value.
GAZETTEER = frozenset(
    "token secret password passwd pwd key apikey api_key access_key auth bearer credential pin ssn iban "
    "account card phone tel mobile email mail ip login".split()
)
VOTES = ("exact", "random_shape", "announced", "assigned", "long", "mixed")
Span = tuple[int, int, int]


def luhn(digits: str) -> bool:
    doubled = (int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits)))
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost matches, found from their at signs so that long texts take linear time."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = free + len(text[free:at].rstrip(LOCAL))
        match = DOMAIN.match(text, at) if start < at else None
        if match:
            yield start, match.end()
        free = match.end() if match else at + 1
        at = text.find("@", free)


def exact_spans(text: str) -> list[Span]:
    """Spans ``(start, kind, end)`` of the kinds with an exact definition, sorted."""
    found = [(a, 0, b) for a, b in emails(text)]
    if not MARKED.search(text):
        return found
    for m in ADDRESS.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part) <= 255 for part in m.group().split(".")):
            found.append((m.start(), 1, m.end()))
    for m in CARD.finditer(text):
        digits = m.group().replace(" ", "").replace("-", "")
        if 12 <= len(digits) <= 19 and luhn(digits):
            found.append((m.start(), 2, m.end()))
    for m in PHONE.finditer(text) if "+" in text else ():
        if 9 <= sum(map(str.isdigit, m.group())) <= 15:
            found.append((m.start(), 3, m.end()))
    return sorted(found)


def candidates(text: str, exact: list[Span]) -> Iterator[tuple[int, int, int]]:
    """Candidates ``(start, end, votes)``, the votes as one bit each; exact spans are among them."""

    def votes(start: int, end: int, certain: bool) -> int:
        value, before = text[start:end], text[max(0, start - 24) : start]
        words = re.findall(r"[a-z_]+", before.lower())
        letters = sum(map(str.isalpha, value))
        said = (
            certain,
            bool(re.fullmatch(r"[0-9a-fA-F]{16,}|[A-Za-z0-9+/_-]{24,}=*", value)),
            any(word in GAZETTEER for word in words[-3:]),
            bool(re.search(r"[=:]\s*[\"'`]?$", before)),
            len(value) >= 16,
            bool(letters) and len(value) - letters >= 4,
        )
        return sum(vote << bit for bit, vote in enumerate(said))

    for start, _, end in exact:
        yield start, end, votes(start, end, True)
    place, spans = 0, iter(exact)
    taken = next(spans, None)
    while mark := MARKED.search(text, place):
        start = mark.start()
        while start > place and text[start - 1] not in EDGES:
            start -= 1
        end = mark.end()
        while end < len(text) and text[end] not in EDGES:
            end += 1
        while taken and taken[2] <= start:
            taken = next(spans, None)
        if not taken or taken[0] >= end:
            yield start, end, votes(start, end, False)
        place = end


def agreement(votes: np.ndarray, counts: np.ndarray, rounds: int = 100) -> np.ndarray:
    """Probability that each vote pattern marks private data, by expectation-maximisation.

    Labelers are taken as independent given the truth. The share of votes starts the estimate. Exact
    matches are private by definition, and a candidate without any vote is not.
    """
    truth = np.clip(votes.mean(1), 0.05, 0.95)
    for _ in range(rounds):
        log = []
        for share in (truth, 1 - truth):
            weight = share * counts
            rate = (weight @ votes + 0.5) / (weight.sum() + 1)
            log.append(votes @ np.log(rate) + (1 - votes) @ np.log(1 - rate) + np.log(weight.sum() + 1))
        truth = 1 / (1 + np.exp(np.clip(log[1] - log[0], -50, 50)))
        truth = np.where(votes[:, 0] == 1, 1, np.where(votes.any(1), truth, 0))
    return truth


def classifier(votes: np.ndarray, counts: np.ndarray, truth: np.ndarray) -> np.ndarray:
    """Logistic weights (the last is the constant) for a span's votes but the exact one.

    Exact matches need no classifier, so it learns from the other candidates alone.
    """
    x = np.hstack([votes[:, 1:], np.ones((len(votes), 1))])
    counts = counts * (votes[:, 0] == 0)
    weights, share = np.zeros(x.shape[1]), counts / max(1, counts.sum())
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ weights))
        slope = x.T @ (share * (truth - p)) - 1e-3 * weights
        curve = (x.T * (share * p * (1 - p))) @ x + 1e-3 * np.eye(len(weights))
        weights += np.linalg.solve(curve, slope)
    return weights


def train(texts: DataFrame, text: str = "text") -> np.ndarray:
    """Classifier weights from the votes over all texts; an empty corpus gives weights of zero."""

    def run(rows):
        return [[[v for _, _, v in candidates(x, exact_spans(x))] if x else [] for x in rows.to_pylist()]]

    cast = map_column(texts.select(text), text, "_votes array<int>", lambda: run)
    counted = cast.select(F.explode("_votes").alias("votes")).groupBy("votes").count().toPandas()
    patterns = counted["votes"].to_numpy(int)
    votes = (patterns[:, None] >> np.arange(len(VOTES)) & 1).astype(float)
    counts = counted["count"].to_numpy(float)
    return classifier(votes, counts, agreement(votes, counts))


def spans_of(text: str | None, weights: np.ndarray) -> list[Span]:
    """All spans of a text: those with an exact definition, and what the classifier adds."""
    if not text:
        return []
    found = exact = exact_spans(text)
    for start, end, votes in candidates(text, exact):
        said = [votes >> bit & 1 for bit in range(1, len(VOTES))]
        if not votes & 1 and np.dot(weights, [*said, 1]) > 0:
            found = [*found, (start, len(KINDS) - 1, end)]
    return sorted(found)


def find(texts: DataFrame, weights: np.ndarray, text: str = "text", new: str = "spans") -> DataFrame:
    """``texts`` with its spans: kind, start and end in code points, and whether it is exact."""

    def spans(value: str | None) -> list[dict]:
        exact = len(KINDS) - 1
        return [{"kind": KINDS[k], "start": a, "end": b, "exact": k < exact} for a, k, b in spans_of(value, weights)]

    declared = f"`{new}` array<struct<kind: string, start: int, end: int, exact: boolean>>"
    return map_column(texts, text, declared, lambda: lambda rows: [[spans(x) for x in rows.to_pylist()]])


def redact(texts: DataFrame, weights: np.ndarray, text: str = "text") -> DataFrame:
    """``texts`` with every span replaced by its kind in angle brackets; overlapping spans merge."""

    def cleaned(value: str | None) -> str | None:
        parts, place = [], 0
        for start, kind, end in spans_of(value, weights):
            if start >= place:
                parts += [value[place:start], f"<{KINDS[kind].upper()}>"]
            place = max(place, end)
        return "".join(parts) + value[place:] if parts else value

    made = map_column(texts, text, f"`{text}` string", lambda: lambda rows: [[cleaned(x) for x in rows.to_pylist()]])
    return made.select(*map(quoted, texts.columns))


def listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def document_spans(spark: SparkSession, root: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    documents = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    found = find(documents, train(documents)).drop("text")
    of = lambda kind: F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id",
        *map(of, KINDS[:4]),
        F.sha2(listed(F.filter("spans", lambda s: s.exact)), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
        of("secret"),
    )
