"""Find personal data in whole texts, and cut it out.

E-mail addresses, IP addresses, card and phone numbers have a fixed form and are
found by pattern.  Secrets, account numbers and names have none: a pattern only
proposes them, and several labelers vote on each proposal.  Some look at its
shape, some look words up in lists, some read what stands before it, and none is
reliable alone.  Expectation-maximisation estimates from their agreement how far
to trust each one and how likely each proposal is personal; a logistic classifier
learns those likelihoods from votes and shape, and its verdict counts.

All work on texts is done with Spark's own functions.  The driver sees only how
many proposals share each combination of votes and shape, which is at most
``2 ** len(SIGNS)`` rows.

A null text counts as empty.  Every row gives one row, repeated rows too.  A
collection without proposals has only the spans of fixed form.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starlathe.session import job_dir
from starlathe.sources.tables import Tables

#: Patterns of the kinds with a fixed form.  Possessive repeats and the look
#: behind keep a search linear in very long words; \G lets a match begin where
#: the one before it ended.
FIXED = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Forms of address.
TITLES = ("Mr", "Mrs", "Ms", "Miss", "Dr", "Prof", "Herr", "Frau", "Monsieur", "Madame", "Mme", "Sr", "Sra", "Don", "Dona")
#: Patterns that propose spans of the other kinds.
PROPOSED = {
    # Twelve or more letters, digits and joining marks with a digit among them.
    "secret": r"(?<![A-Za-z0-9_+/-])(?=[A-Za-z_+/-]*+[0-9])[A-Za-z0-9_+/-]{12,}+",
    # Two capitalised words in a row, without a form of address.
    "name": rf"(?<!\p{{L}})(?!(?:{'|'.join(TITLES)})\b)\p{{Lu}}\p{{Ll}}++ \p{{Lu}}\p{{Ll}}++",
}

#: Words that announce a secret or an account.
FIELD_NAMES = ("token", "password", "passwd", "pwd", "secret", "key", "apikey", "api_key", "access_key", "auth", "bearer",
               "credential", "iban", "ssn", "passport", "account", "license", "licence", "pin")
#: Common given names.
GIVEN_NAMES = (
    "Anna", "Anne", "Barbara", "Carlos", "Carmen", "Charles", "Christine", "Daniel", "David", "Elena", "Elizabeth", "Emma",
    "Hans", "Isabel", "James", "Jean", "Jennifer", "John", "Jose", "Juan", "Julia", "Karl", "Klaus", "Laura", "Linda", "Louis",
    "Lucia", "Luis", "Maria", "Marie", "Mary", "Michael", "Michel", "Monika", "Patricia", "Paul", "Peter", "Pierre", "Robert",
    "Sarah", "Sophie", "Susan", "Thomas", "Ursula", "William", "Wolfgang")

#: Characters before a proposal that labelers read.
CONTEXT = 24
#: How likely a proposal must be personal to count.
LIKELY = 0.5

_SPAN = "array<struct<start:int,end:int,value:string,before:string>>"


def _located(found: Column, gaps: Column) -> Column:
    """Start, end, value and left context of matches, from the text between them."""
    def step(state: Column, x: Column) -> Column:
        start = state["at"] + F.length(x["gap"])
        end = start + F.length(x["value"])
        span = F.struct(start.alias("start"), end.alias("end"), x["value"].alias("value"),
                        F.substring(x["gap"], -CONTEXT, CONTEXT).alias("before"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    begin = F.struct(F.lit(0).alias("at"), F.array().cast(_SPAN).alias("spans"))
    pairs = F.arrays_zip(found.alias("value"), F.slice(gaps, 1, F.size(found)).alias("gap"))
    return F.aggregate(pairs, begin, step)["spans"]


def _valid(kind: str, value: Column) -> Column:
    """The tests that a match of fixed form must pass."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        part = "0*+(?:[0-9]{0,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
        return value.rlike(rf"^{part}(?:\.{part}){{3}}$")
    if kind == "card":
        return F.length(digits).between(13, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


#: What labelers say of a proposal, for or against it, and what else is known of its shape.
#: Each takes the kind, the value and the text before.
SIGNS = {
    "shape_for": lambda kind, value, before: F.when(
        kind == "secret", value.rlike("^(?:[0-9a-f]{16,}|[0-9A-F]{16,}|[A-Z]{2}[0-9]{2}[A-Z0-9]{11,30})$")).otherwise(F.lit(False)),
    "list_for": lambda kind, value, before: F.when(
        kind == "secret", F.lower(before).rlike(rf"(?:^|[^a-z])(?:{'|'.join(FIELD_NAMES)})[^a-z0-9]*$")).otherwise(
        F.substring_index(value, " ", 1).isin(*GIVEN_NAMES)),
    "context_for": lambda kind, value, before: F.when(
        kind == "secret", before.rlike("[=:]\\s*[\"']?$")).otherwise(before.rlike(rf"(?:^|\P{{L}})(?:{'|'.join(TITLES)})\.? $")),
    "shape_against": lambda kind, value, before: F.when(
        kind == "secret", value.rlike("^[0-9_+/-]+$|^[a-z]+[_+/-]|[/+].*[/+]")).otherwise(F.lit(False)),
    "context_against": lambda kind, value, before: F.when(
        kind == "secret", before.rlike("[./@?&#]$") | F.lower(before).rlike("(?:commit|version|sha[0-9]*|isbn|doi)[^a-z]*$"))
        .otherwise(before.rlike(r"(?:^|[.!?\n])\s*$")),
    "no_sign_for": None,
    "long": lambda kind, value, before: F.length(value) >= 18,
    "is_name": lambda kind, value, before: kind == "name",
}
#: Labelers: the sign by which each votes for a proposal, and the one by which it votes against.
LABELERS = (("shape_for", "shape_against"), ("list_for", "no_sign_for"), ("context_for", "context_against"))


def _signs(kind: str, span: Column) -> Column:
    """The signs of a proposal as bits of a number, in the order of ``SIGNS``."""
    found = {name: sign(F.lit(kind), span["value"], span["before"]) for name, sign in SIGNS.items() if sign}
    found["no_sign_for"] = ~(found["shape_for"] | found["list_for"] | found["context_for"])
    bits = [F.when(found[name], 1 << i).otherwise(0) for i, name in enumerate(SIGNS)]
    return sum(bits[1:], bits[0])


def _of_form(kind: str) -> Column:
    valid = F.filter(f"_at_{kind}", lambda s: _valid(kind, s["value"]))
    return F.transform(valid, lambda s: F.struct(F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end")))


def _judged_later(kind: str) -> Column:
    return F.transform(f"_at_{kind}", lambda s: F.struct(
        F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end"), _signs(kind, s).alias("signs")))


def propose_spans(docs: DataFrame) -> DataFrame:
    """Add ``fixed`` (spans found by form) and ``proposals`` (spans to be judged) to ``docs`` (text)."""
    text = F.coalesce(F.col("text"), F.lit(""))
    patterns = FIXED | PROPOSED
    out = docs.select("*", *(F.regexp_extract_all(text, F.lit(p), F.lit(0)).alias(f"_found_{k}") for k, p in patterns.items()))
    located = {k: F.when(F.size(f"_found_{k}") > 0, _located(F.col(f"_found_{k}"), F.split(text, p, -1)))
               .otherwise(F.array().cast(_SPAN)) for k, p in patterns.items()}
    out = out.select(*docs.columns, *(c.alias(f"_at_{k}") for k, c in located.items()))
    fixed = [_of_form(k) for k in FIXED]
    proposals = [_judged_later(k) for k in PROPOSED]
    return out.select(*docs.columns, F.concat(*fixed).alias("fixed"), F.concat(*proposals).alias("proposals"))


def estimate_labels(signs: np.ndarray, counts: np.ndarray, rounds: int = 100) -> np.ndarray:
    """How likely the proposals with each combination of signs are personal.

    ``signs`` has a row of 0 and 1 for each combination.  Expectation-maximisation
    over the votes: labelers are taken to err independently, each at rates of its own.
    """
    column = dict(zip(SIGNS, signs.T.astype(int)))
    votes = [np.where(column[a] == 1, 1, -column[b]) for a, b in LABELERS]
    likely = 1 / (1 + np.exp(1.0 - 2.0 * sum(votes)))
    for _ in range(rounds):
        score = []
        for wanted, weight in ((-1, (1 - likely) * counts), (1, likely * counts)):
            total = np.log(weight.sum() + 1.0)
            for vote in votes:
                # A few imagined agreements keep the two classes from trading places.
                rates = np.array([weight[vote == v].sum() + (2.0 if v == wanted else 0.5) for v in (-1, 0, 1)])
                total = total + np.log(rates / rates.sum())[vote + 1]
            score.append(total)
        likely = 1 / (1 + np.exp(np.clip(score[0] - score[1], -50, 50)))
    return likely


def fit_classifier(signs: np.ndarray, likely: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Weights of the signs, and a constant, of a logistic classifier for ``likely``."""
    x = np.hstack([signs, np.ones((len(signs), 1))])
    share = counts / counts.sum()
    weights = np.zeros(x.shape[1])
    for _ in range(50):  # Newton's method with a small pull towards zero
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -50, 50)))
        slope = x.T @ (share * (likely - p)) - 1e-3 * weights
        bend = (x * (share * p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(len(weights))
        weights += np.clip(np.linalg.solve(bend, slope), -2, 2)
    return weights


def learn_classifier(proposed: DataFrame) -> np.ndarray:
    """Learn from the ``proposals`` of a collection which ones are personal."""
    rows = (proposed.select(F.explode("proposals").alias("p")).groupBy("p.signs").agg(F.count(F.lit(1)).alias("n"))
            .orderBy("signs").collect())
    if not rows:
        return np.zeros(len(SIGNS) + 1)
    signs = np.array([[r.signs >> i & 1 for i in range(len(SIGNS))] for r in rows], float)
    counts = np.array([r.n for r in rows], float)
    return fit_classifier(signs, estimate_labels(signs, counts), counts)


def find_personal_data(docs: DataFrame, keep: list[str]) -> DataFrame:
    """The columns ``keep`` of ``docs`` (text) with ``fixed`` and ``spans``: the spans of
    fixed form, and those with the accepted proposals, each a (kind, start, end) in code points."""
    spark = docs.sparkSession
    path = job_dir(spark, "proposals")
    propose_spans(docs).select(*keep, "fixed", "proposals").write.parquet(path)
    proposed = spark.read.parquet(path)
    *weights, constant = map(float, learn_classifier(proposed))
    limit = float(np.log(LIKELY / (1 - LIKELY)))

    def accepted(p: Column) -> Column:
        score = F.lit(constant)
        for i, weight in enumerate(weights):
            score = score + F.when(F.getbit(p["signs"], F.lit(i)) == 1, weight).otherwise(0.0)
        return score > limit

    added = F.transform(F.filter("proposals", accepted), lambda p: F.struct(p["kind"], p["start"], p["end"]))
    return proposed.select(*keep, "fixed", F.concat("fixed", added).alias("spans"))


def written_spans(spans: Column) -> Column:
    """Spans as "kind:start:end", joined by commas."""
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))


def redact(text: Column, spans: Column) -> Column:
    """``text`` with each span replaced by its kind, such as ``<EMAIL>``; overlapping spans go together."""
    def step(state: Column, s: Column) -> Column:
        apart = s["start"] >= state["at"]
        piece = F.concat(F.substring(text, state["at"] + 1, s["start"] - state["at"]), F.lit("<"), F.upper(s["kind"]), F.lit(">"))
        return F.struct(F.greatest(state["at"], s["end"]).alias("at"), F.concat(state["out"], F.when(apart, piece).otherwise("")).alias("out"))

    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"], s["end"], s["kind"])))
    return F.aggregate(ordered, F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), step,
                       lambda state: F.concat(state["out"], F.substring(text, state["at"] + 1, F.length(text))))


def personal_data_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of personal data in each document."""
    found = find_personal_data(Tables(spark, tables_dir).documents.select("doc_id", "text"), ["doc_id"])
    count = lambda kind: F.size(F.filter("fixed", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, FIXED), F.sha2(written_spans(F.col("fixed")), 256).alias("base_sha256"),
                        written_spans(F.col("spans")).alias("spans"))
