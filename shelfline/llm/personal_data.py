"""Personal data in whole texts: e-mail and IP addresses, card and phone numbers.

Strict patterns find most of it. Looser patterns add candidates, such as phone
numbers without a country code or digits that a strict match swallowed. Three
labelers vote on every span: its form, lists of known value parts, and the
words before it. Expectation-maximisation estimates from all spans how reliable
each labeler is; its probabilities train a classifier on votes and shape, which
decides about the candidates.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass
from math import exp, log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.llm.columns import bind, whole

KINDS = ("email", "ip", "card", "phone")
#: Strict patterns. Possessive repeats and the tests before the first character
#: change no match; they keep the search linear in long runs.
STRICT = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"(?<![0-9])[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: National numbers: with a leading 0 as in Germany, France and Britain, but no
#: dates, or nine digits as in Spain.
NATIONAL = (r"(?<![0-9][.,/-])(?:(?![0-9]{1,2}[./-][0-9]{1,2}[./-](?:19|20)[0-9]{2}(?![0-9]))(?=\(?0[1-9](?:[\x20()./-]{0,3}[0-9]){7})"
            r"(?:\(0[0-9]{1,5}\)|0[0-9]{1,5})(?:[\x20./-]{1,3}[0-9]{2,8}+){1,5}|0[1-9][0-9]{7,10}"
            r"|[6-9][0-9]{2}(?:(?:[\x20.-][0-9]{3}){2}|(?:[\x20.-][0-9]{2}){3})"
            r"|[89][0-9][\x20.-][0-9]{3}(?:[\x20.-][0-9]{2}){2})")
LOOSE = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}+ ?[(\[](?:at|AT)[)\]] ?[A-Za-z0-9-]++"
             r"(?: ?(?:\.|[(\[](?:dot|DOT)[)\]]) ?[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9A-Za-z:])[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{1,4}){7}(?![0-9A-Za-z:])",
    "card": r"(?<![0-9A-Za-z])[0-9]{4}([\x20-]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}(?![0-9A-Za-z])",
    "phone": r"(?<![0-9A-Za-z+])(?:(?:\+[0-9]{1,3}[\x20.-]?)?(?:\([0-9]{3}\)\x20?|[0-9]{3}[\x20.-])[0-9]{3}"
             rf"[\x20.-][0-9]{{4}}|{NATIONAL})(?![0-9A-Za-z])",
}
#: What a text must contain for a search to be worth it.
NEEDS = {"email": r"@|[(\[](?:at|AT)[)\]]", "ip": r"[0-9A-Fa-f][.:][0-9A-Fa-f]", "card": r"[0-9]", "phone": r"[0-9]"}
#: Common ends of mail hosts, first digits of card issuers, of country codes and
#: of national numbers in groups.
KNOWN = {
    "email": r"(?i)(?:\.|dot[)\]] ?)(?:com|org|net|edu|gov|io|info|de|fr|es|it|nl|uk|eu|ch|at|ca|au|jp)$",
    "ip": r"^(?:2[0-9A-Fa-f]{3}:|f[cde]|[1-9][0-9]{0,2}\.)",
    "card": r"^(?:4|5[1-5]|2[2-7]|3[47]|6)",
    "phone": r"^\+(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58])|^\(?0[1-9][0-9]*[)\x20./-]",
}
CUES = {
    "email": r"(?i)\b(?:e-?mail|contact|write to|reach|adresse)\b",
    "ip": r"(?i)\b(?:ip|host|server|address|client|login)\b",
    "card": r"(?i)\b(?:card|credit|visa|mastercard|payment|karte|carte|tarjeta)\b",
    "phone": r"(?i)\b(?:phone|tel|telephone|mobile|call|fax|telefon|t[ée]l[ée]phone|tel[ée]fono)\b",
}
#: Words before numbers that are something else.
OTHER_CUES = r"(?i)\b(?:version|isbn|issn|order|invoice|serial|token|password|article|section|page|id|no)\b[ .:#=\"]*$"
CONTEXT_CHARS = 30
VOTES = ("form", "known", "context")
YES, ABSTAIN, NO = 1, 0, -1
SPAN = "struct<kind:string,start:int,end:int,strict:boolean,form:int,known:int,context:int,digits:int>"


@dataclass(frozen=True)
class SpanClassifier:
    """The kinds of spans, by votes and shape, that are taken for personal data."""

    accepted: frozenset[str]


def matches(text: Column, pattern: str) -> Column:
    """Matches in order: value, start and end in code points, and the text before."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    placed = F.zip_with(F.slice(F.split(text, pattern, -1), F.lit(1), F.size(found)), found,
                        lambda gap, value: F.struct(gap.alias("gap"), value.alias("value")))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<int>").alias("starts"))

    def spans(rows: Column) -> Column:
        starts = F.aggregate(rows, start, lambda sofar, row: F.struct(
            (sofar["at"] + F.length(row["gap"]) + F.length(row["value"])).alias("at"),
            F.array_append(sofar["starts"], sofar["at"] + F.length(row["gap"])).alias("starts")))["starts"]
        return F.zip_with(rows, starts, lambda row, at: F.struct(
            row["value"].alias("value"), at.alias("start"), (at + F.length(row["value"])).alias("end"),
            F.substring(row["gap"], -CONTEXT_CHARS, CONTEXT_CHARS).alias("before")))

    return bind(placed, spans)


def valid(kind: str, value: Column) -> Column:
    """The rule that a strict match has to meet besides its pattern."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda part: bind(F.ltrim(part, F.lit("0")), lambda number: (
            F.length(number) < 3) | ((F.length(number) == 3) & (number <= "255"))))
    if kind == "card":
        return F.length(digits).between(16, 19) & passes_luhn(digits)
    if kind == "phone":
        return F.length(digits).between(8, 15)
    return F.lit(True)


def passes_luhn(digits: Column) -> Column:
    def weighted(digit: Column, at: Column) -> Column:
        doubled = digit.cast("int") * 2
        return F.when(at % 2 == 0, digit.cast("int")).otherwise(doubled - F.when(doubled > 9, 9).otherwise(0))

    return F.aggregate(F.transform(F.split(F.reverse(digits), ""), weighted), F.lit(0), lambda a, b: a + b) % 10 == 0


def voted_spans(text: Column) -> Column:
    """Strict spans and loose candidates of a whole text, each with its votes.

    Strict spans come by kind, then by start; the candidates that overlap none
    of them follow.
    """
    def spans(source: Column, kind: str, strict: bool) -> Column:
        found = matches(source, (STRICT if strict else LOOSE)[kind])
        if strict:
            found = F.filter(found, lambda span: valid(kind, span["value"]))
        return F.transform(found, lambda span: _vote(span, kind, strict))

    def searched(source: Column, strict: bool) -> Column:
        return F.concat(*(F.when(source.rlike(NEEDS[kind]), spans(source, kind, strict))
                          .otherwise(F.array().cast(f"array<{SPAN}>")) for kind in KINDS))

    def with_candidates(source: Column) -> Column:
        return bind(searched(source, True), lambda strict: F.concat(strict, F.filter(
            searched(source, False), lambda span: ~F.exists(
                strict, lambda other: (other["start"] < span["end"]) & (span["start"] < other["end"])))))

    return bind(whole(text), lambda source: F.when(source.rlike(r"[0-9]|@|[(\[](?:at|AT)[)\]]"), with_candidates(source))
                .otherwise(F.array().cast(f"array<{SPAN}>")))


def _vote(span: Column, kind: str, strict: bool) -> Column:
    digits = F.regexp_replace(span["value"], "[^0-9]", "")
    form = {"email": F.lit(YES if strict else ABSTAIN), "ip": F.lit(YES),
            "card": F.when(passes_luhn(digits), YES).otherwise(NO),
            "phone": F.when(span["value"].startswith("+"), YES).otherwise(ABSTAIN)}[kind]
    known = F.when(span["value"].rlike(KNOWN[kind]), YES).otherwise(ABSTAIN)
    context = F.when(span["before"].rlike(CUES[kind]), YES).when(span["before"].rlike(OTHER_CUES), NO).otherwise(ABSTAIN)
    return F.struct(F.lit(kind).alias("kind"), span["start"].alias("start"), span["end"].alias("end"),
                    F.lit(strict).alias("strict"), form.alias("form"), known.alias("known"),
                    context.alias("context"), F.length(digits).alias("digits")).cast(SPAN)


def _shape(span: Column) -> Column:
    return F.concat_ws("|", *(span[name].cast("string") for name in ("kind", *VOTES)),
                       F.least(span["digits"], F.lit(32)).cast("string"))


def train_span_classifier(documents: DataFrame) -> SpanClassifier:
    """Learn from the votes on every span of all documents.

    What reaches the driver is one count per combination of kind, votes and
    number of digits, a few thousand at most for any corpus.
    """
    spans = documents.select(F.explode(voted_spans(F.col("text"))).alias("span"))
    counts = {row.shape: row["n"] for row in spans.groupBy(_shape(F.col("span")).alias("shape"))
              .agg(F.count("*").alias("n")).collect()}
    rows = {shape: (kind, tuple(map(int, votes)), int(digits), counts[shape]) for shape in sorted(counts)
            for kind, *votes, digits in [shape.split("|")]}
    chances = estimate_labels([(kind, votes, n) for kind, votes, _, n in rows.values()])
    return SpanClassifier(fit_shapes(rows, chances))


def estimate_labels(rows: list[tuple[str, tuple[int, ...], int]], rounds: int = 50) -> list[float]:
    """Probability that each row of (kind, votes, count) is personal data.

    Alternates between the probabilities and how often each labeler says yes and
    no to true and to false spans of a kind. An abstention says nothing.
    """
    start = {True: {YES: 7.0, NO: 0.5}, False: {YES: 1.5, NO: 4.0}}
    sums = {(kind, labeler, truth): dict(start[truth]) for kind in KINDS for labeler in range(len(VOTES)) for truth in start}
    chances: list[float] = []
    for _ in range(rounds):
        def evidence(kind: str, labeler: int, vote: int) -> float:
            true, false = sums[kind, labeler, True], sums[kind, labeler, False]
            return log(true[vote] / sum(true.values())) - log(false[vote] / sum(false.values()))

        chances = [1 / (1 + exp(-sum(evidence(kind, labeler, vote) for labeler, vote in enumerate(votes) if vote != ABSTAIN)))
                   for kind, votes, _ in rows]
        sums = {key: dict(start[key[2]]) for key in sums}
        for chance, (kind, votes, n) in zip(chances, rows):
            for labeler, vote in enumerate(votes):
                if vote != ABSTAIN:
                    sums[kind, labeler, True][vote] += n * chance
                    sums[kind, labeler, False][vote] += n * (1 - chance)
    return chances


def fit_shapes(rows: dict[str, tuple[str, tuple[int, ...], int, int]], chances: list[float]) -> frozenset[str]:
    """Shapes that a classifier, trained on the probabilities, accepts.

    It adds up what each vote and the number of digits say. Abstentions and
    numbers of digits that are rarely met say little, and a span that no
    labeler affirms is rejected.
    """
    seen: dict[tuple, list[float]] = defaultdict(lambda: [0.0, 0.0])
    total: dict[str, list[float]] = defaultdict(lambda: [1.0, 1.0])
    features = {shape: [(kind, name, value) for name, value in (*zip(VOTES, votes), ("digits", digits)) if value != ABSTAIN or name == "digits"]
                for shape, (kind, votes, digits, _) in rows.items()}
    for (shape, (kind, _, _, n)), chance in zip(rows.items(), chances):
        for side, share in enumerate((chance, 1 - chance)):
            total[kind][side] += n * share
            for feature in features[shape]:
                seen[feature][side] += n * share

    def odds(shape: str) -> float:
        usual = [side / sum(total[rows[shape][0]]) for side in total[rows[shape][0]]]
        return sum(log((seen[f][0] + 10 * usual[0]) / (seen[f][1] + 10 * usual[1]) * usual[1] / usual[0]) for f in features[shape])

    likely = {shape for shape, chance in zip(rows, chances) if chance > 0.5}
    return frozenset(shape for shape in rows if YES in rows[shape][1] and (shape in likely or odds(shape) > 0))


def find_personal_data(documents: DataFrame, classifier: SpanClassifier) -> DataFrame:
    """``documents`` with ``personal_data``: the spans found in each whole text.

    Strict spans are always kept, candidates if the classifier accepts them.
    Starts and ends count code points, ends are exclusive. A null or empty text
    has none.
    """
    accepted = sorted(classifier.accepted) or [""]
    return documents.withColumn("personal_data", F.filter(
        voted_spans(F.col("text")), lambda span: span["strict"] | _shape(span).isin(accepted)))


def span_list(spans: Column) -> Column:
    """Spans as text, ``kind:start:end`` by kind, then start, joined by commas."""
    order = F.array(*map(F.lit, KINDS))
    placed = F.array_sort(F.transform(spans, lambda span: F.struct(
        F.array_position(order, span["kind"]).alias("kind_at"), span["start"].alias("start"),
        F.concat_ws(":", span["kind"], span["start"].cast("string"), span["end"].cast("string")).alias("text"))))
    return F.array_join(F.transform(placed, lambda span: span["text"]), ",")


def redact(text: Column, spans: Column) -> Column:
    """``text`` with every span replaced by its kind in capitals, as ``<EMAIL>``.

    Of overlapping spans the first keeps its name and the others vanish with it.
    """
    def joined(ordered: Column) -> Column:
        begin = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

        def step(sofar: Column, span: Column) -> Column:
            before = F.substring(text, sofar["at"] + 1, span["start"] - sofar["at"])
            parts = F.concat(sofar["parts"], F.array(before, F.concat(F.lit("<"), F.upper(span["kind"]), F.lit(">"))))
            return F.struct(F.greatest(sofar["at"], span["end"]).alias("at"),
                            F.when(span["start"] >= sofar["at"], parts).otherwise(sofar["parts"]).alias("parts"))

        return F.aggregate(ordered, begin, step, lambda end: F.concat(
            F.array_join(end["parts"], ""), F.substring(text, end["at"] + 1, F.length(text))))

    by_start = F.array_sort(F.transform(spans, lambda span: F.struct(
        span["start"].alias("start"), span["end"].alias("end"), span["kind"].alias("kind"))))
    return F.when(F.size(spans) > 0, bind(by_start, joined)).otherwise(text)
