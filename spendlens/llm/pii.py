"""Personal data in text, by fixed formats and by weakly supervised learning.

Four formats are always reported: e-mail addresses, IP addresses, card numbers
and phone numbers.  Other runs of digits may be personal too.  For these,
three labelers vote: the shape of the number, a list of card issuers' prefixes
and the words before it.  Expectation maximisation estimates from their
agreement how reliable each is; the resulting soft labels train a classifier on
the span's own features, which decides.
"""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from spendlens.llm.store import settle
from spendlens.llm.words import bind

# The possessive and look-behind forms find what the plain patterns would, in
# linear time and constant stack.  \G lets a match follow the one before it.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}"
CARD = r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){15,18}+(?![\x20-]?[0-9])"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
KINDS = ("email", "ip", "card", "phone")

#: Nine to nineteen digits with at most two separators between neighbours.
NUMBER = r"(?<![0-9])(?<![0-9][\x20().-])(?<![0-9][\x20().-]{2})[0-9](?:[\x20().-]{0,2}[0-9]){8,18}+(?![\x20().-]{0,2}[0-9])"
PHONE_SHAPE = r"^[0-9]{3}\)?[ .-]{1,2}[0-9]{3}[ .-][0-9]{4}$"
#: First digits that card issuers use.
ISSUERS = r"^(?:4|5[1-5]|2[2-7]|3[47]|6011|65)"
PERSONAL_WORDS = r"(?i)\b(?:phone|tel|call|mobile|fax|card|visa|mastercard|account|iban|ssn|contact)\b\W*$"
OTHER_WORDS = r"(?i)\b(?:order|invoice|isbn|id|no|item|page|total|version|serial|sku)\b\W*$"

VOTERS = ("shape", "issuer", "words")
TRAITS = ("digits", "parted", "spoken")
#: Matches of a text that are placed together.
CHUNK = 64


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Whether a string of digits has a valid Luhn check digit."""

    def add(total: Column, i: Column) -> Column:
        digit = F.substr(digits, F.length(digits) - i, F.lit(1)).cast("int")
        twice = digit * 2
        return total + F.when(i % 2 == 0, digit).otherwise(F.when(twice > 9, twice - 9).otherwise(twice))

    return F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), add) % 10 == 0


def located(text: Column, pattern: str) -> Column:
    """Matches of ``pattern`` in order: start, end (code points, exclusive), text and the gap before."""
    gaps, found = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    kind = "array<struct<start:int,end:int,text:string,gap:string>>"

    def place(pairs: Column) -> Column:
        """Each step copies what it adds to, so matches are placed in short chunks."""

        def last_end(spans: Column) -> Column:
            return F.try_element_at(spans, F.lit(-1))["end"]

        def add_chunk(chunks: Column, number: Column) -> Column:
            def step(done: Column, pair: Column) -> Column:
                before = F.coalesce(last_end(done), last_end(F.try_element_at(chunks, F.lit(-1))), F.lit(0))
                start = before + F.length(pair["gap"])
                span = F.struct(
                    start.alias("start"),
                    (start + F.length(pair["text"])).alias("end"),
                    pair["text"].alias("text"),
                    pair["gap"].alias("gap"),
                )
                return F.concat(done, F.array(span)).cast(kind)

            chunk = F.aggregate(F.slice(pairs, number * CHUNK + 1, F.lit(CHUNK)), F.array().cast(kind), step)
            return F.concat(chunks, F.array(chunk)).cast(f"array<{kind}>")

        numbers = F.sequence(F.lit(0), F.floor(F.size(pairs) / CHUNK).cast("int"))
        return F.flatten(F.aggregate(numbers, F.array().cast(f"array<{kind}>"), add_chunk))

    pairs = bind(found, lambda m: F.zip_with(F.slice(gaps, 1, F.size(m)), m, lambda g, t: F.struct(g.alias("gap"), t.alias("text"))))
    return F.when(text.rlike(pattern), bind(pairs, place)).otherwise(F.array().cast(kind))


def fixed_formats(text: Column) -> dict[str, Column]:
    """The spans of each kind in a text that is not null."""

    def octets(span: Column) -> Column:
        return F.forall(F.split(span["text"], r"\."), lambda p: F.coalesce(p.try_cast("int") <= 255, F.lit(False)))

    def dialled(span: Column) -> Column:
        return F.length(_digits(span["text"])).between(8, 15)

    return {
        "email": located(text, EMAIL),
        "ip": F.filter(located(text, IP), octets),
        "card": F.filter(located(text, CARD), lambda s: passes_luhn(_digits(s["text"]))),
        "phone": F.filter(located(text, PHONE), dialled),
    }


def _judged_number(span: Column) -> Column:
    """Votes (1 personal, 0 not, null none) and traits of a run of digits."""
    digits = _digits(span["text"])
    n = F.length(digits)
    before = F.right(span["gap"], F.lit(24))
    words = F.when(before.rlike(PERSONAL_WORDS), 1).when(before.rlike(OTHER_WORDS), 0)
    shape = F.when((n >= 13) & passes_luhn(digits) | span["text"].rlike(PHONE_SHAPE), 1).otherwise(0)
    issuer = F.when(n.between(15, 16), digits.rlike(ISSUERS).cast("int"))
    return F.struct(
        span["start"].alias("start"),
        span["end"].alias("end"),
        shape.alias("shape"),
        issuer.alias("issuer"),
        words.alias("words"),
        n.alias("digits"),
        span["text"].rlike("[^0-9]").cast("int").alias("parted"),
        F.coalesce(words, F.lit(-1)).alias("spoken"),
    )


def estimate_reliabilities(votes: list[tuple[tuple[int | None, ...], int]], rounds: int = 50) -> list[float]:
    """The chance that each pattern of votes means personal data.

    ``votes`` pairs each pattern with how often it occurs.  Two hidden classes
    and independent voters are assumed; the start takes voters to be right
    four times in five.
    """
    voters = range(len(votes[0][0])) if votes else ()
    right = {(v, c): 0.8 for v in voters for c in (0, 1)}
    share = 0.5
    chances: list[float] = []
    for _ in range(rounds):
        chances = []
        for pattern, _ in votes:
            odds = math.log(share / (1 - share))
            for v, vote in enumerate(pattern):
                if vote is not None:
                    yes, no = right[v, 1], 1 - right[v, 0]
                    odds += math.log(yes / no) if vote else math.log((1 - yes) / (1 - no))
            chances.append(1 / (1 + math.exp(-odds)))
        total = sum(n for _, n in votes)
        share = (sum(p * n for p, (_, n) in zip(chances, votes)) + 1) / (total + 2)
        for v, c in right:
            agree, all_ = 4.0, 5.0
            for p, (pattern, n) in zip(chances, votes):
                if pattern[v] is not None:
                    weight = n * (p if c else 1 - p)
                    all_ += weight
                    agree += weight * (pattern[v] == c)
            right[v, c] = agree / all_
    return chances


def train_span_classifier(counts: list[Row]) -> dict[tuple[int, ...], float]:
    """The chance of personal data for each combination of traits.

    ``counts`` has the votes, the traits and ``n``, how often they occur
    together; its length depends on the labelers, not on the corpus.
    """
    chances = estimate_reliabilities([(tuple(r[v] for v in VOTERS), r["n"]) for r in counts])
    share, seen = [1.0, 1.0], defaultdict(lambda: [1.0, 1.0])
    for p, r in zip(chances, counts):
        for c, weight in enumerate((r["n"] * (1 - p), r["n"] * p)):
            share[c] += weight
            for trait in TRAITS:
                seen[trait, r[trait]][c] += weight
    out = {}
    for r in counts:
        odds = math.log(share[1] / share[0])
        for trait in TRAITS:
            bad, good = seen[trait, r[trait]]
            odds += math.log(good / share[1]) - math.log(bad / share[0])
        out[tuple(r[t] for t in TRAITS)] = 1 / (1 + math.exp(-odds))
    return out


def find_personal_data(
    documents: DataFrame, least_chance: float = 0.9, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Personal data in each row's whole text.

    Returns id, base (array of kind, start, end in the fixed formats, by kind
    and start), a count per kind, and spans: base followed by the ``number``
    spans that the classifier finds personal with at least ``least_chance``
    and that touch none of them.  Positions count code points; ends are
    exclusive.

    A null text is empty.  Repeated rows give equal results.  Other columns
    play no part.  An empty table gives an empty result.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    found = fixed_formats(F.col("text"))

    def labelled(kind: str) -> Column:
        return F.transform(found[kind], lambda s: F.struct(F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end")))

    numbers = F.transform(located(F.col("text"), NUMBER), _judged_number)
    scanned = settle(
        documents.select(F.col(id_col).alias("doc_id"), text.alias("text")).select(
            "doc_id", F.concat(*[labelled(k) for k in KINDS]).alias("base"), numbers.alias("numbers")
        )
    )
    votes = scanned.select(F.explode("numbers").alias("s")).select("s.*")
    counts = votes.groupBy(*VOTERS, *TRAITS).agg(F.count(F.lit(1)).alias("n")).collect()
    chances = train_span_classifier(sorted(counts, key=str))
    personal = [F.lit("/".join(map(str, traits))) for traits, p in sorted(chances.items()) if p >= least_chance]

    def extra(span: Column) -> Column:
        traits = F.concat_ws("/", *[span[t].cast("string") for t in TRAITS])
        apart = ~F.exists("base", lambda b: (b["start"] < span["end"]) & (span["start"] < b["end"]))
        return F.array_contains(F.array(*personal), traits) & apart

    added = F.transform(
        F.filter("numbers", extra),
        lambda s: F.struct(F.lit("number").alias("kind"), s["start"].alias("start"), s["end"].alias("end")),
    )

    def count(kind: str) -> Column:
        return F.size(F.filter("base", lambda b: b["kind"] == kind)).cast("long").alias(f"n_{kind}")

    spans = F.concat("base", added) if personal else F.col("base")
    return scanned.select("doc_id", "base", *[count(k) for k in KINDS], spans.alias("spans"))
