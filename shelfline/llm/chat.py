"""Chat records of different layouts in one training format.

The nested field names of a record are its fingerprint, which selects a
declared mapping to turns; types and values play no part. Turns are written
between control strings, and the same strings inside a text are escaped so that
the text can be read back unchanged.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.llm.columns import bind, whole

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
TRAINED_ROLE = "assistant"
TURNS = "array<struct<role string, text string>>"


@dataclass(frozen=True)
class TurnList:
    """A layout that lists its turns: the list's field and those of role and text."""

    turns: str
    role: str
    text: str

    def fields(self) -> str:
        return f"{self.turns}:[{','.join(sorted((self.role, self.text)))}]"

    def read(self, record: Column) -> Column:
        listed = F.try_variant_get(record, f"$.{self.turns}", f"array<struct<{self.role} string, {self.text} string>>")
        return F.transform(listed, lambda turn: _turn(turn[self.role], turn[self.text]))


@dataclass(frozen=True)
class TurnFields:
    """A layout with one field per turn: (role, field) in the order of the turns."""

    turns: tuple[tuple[str, str], ...]

    def fields(self) -> str:
        return ",".join(sorted(field for _, field in self.turns))

    def read(self, record: Column) -> Column:
        return F.array(*(_turn(F.lit(role), F.try_variant_get(record, f"$.{field}", "string"))
                         for role, field in self.turns))


LAYOUTS = (
    TurnList("messages", "role", "content"),
    TurnList("conversations", "from", "value"),
    TurnFields((("user", "prompt"), ("assistant", "response"))),
    TurnFields((("user", "prompt"), ("assistant", "completion"))),
    TurnFields((("user", "question"), ("assistant", "answer"))),
    TurnFields((("user", "instruction"), ("assistant", "output"))),
    TurnFields((("system", "instruction"), ("user", "input"), ("assistant", "output"))),
    TurnFields((("system", "system"), ("user", "prompt"), ("assistant", "response"))),
)
#: Names that other layouts give to the roles.
ROLE_NAMES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}


def _turn(role: Column, text: Column) -> Column:
    named = F.coalesce(role, F.lit(""))
    for name, usual in ROLE_NAMES.items():
        named = F.when(role == name, usual).otherwise(named)
    return F.struct(named.alias("role"), whole(text).alias("text"))


def field_names(record: Column) -> Column:
    """The nested field names of a variant, sorted, without types."""
    schema = F.schema_of_variant(record)
    names = F.regexp_replace(schema, r": (?:(?!OBJECT<|ARRAY<)[A-Z]+(?:\([0-9, ]*\))?)(?=[,>]|$)", "")
    for old, new in ((": ARRAY<OBJECT<", ":["), (">>", "]"), ("OBJECT<", ""), (">", ""), (", ", ",")):
        names = F.replace(names, F.lit(old), F.lit(new))
    return names


def escape(text: Column) -> Column:
    """``text`` without ``<|``: every ``<`` and ``|`` get one more backslash between them."""
    return F.regexp_replace(text, r"<(\\*+)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def format_chats(records: DataFrame) -> DataFrame:
    """``records`` with the JSON text ``record`` replaced by the formatted chat.

    ``formatted`` holds the turns, and ``loss_mask`` per turn how many code
    points after its start are skipped and how many are then trained on: the
    assistant's texts. ``layout`` is the fingerprint's hash. A record of an
    unknown layout or broken JSON keeps its row, with nulls. Null roles and
    texts count as empty, and role names are URL-encoded.
    """
    parsed = records.withColumn("record", F.try_parse_json("record"))
    marked = parsed.withColumn("layout", F.xxhash64(field_names(F.col("record"))))
    turns = F.lit(None).cast(TURNS)
    for layout in LAYOUTS:
        turns = F.when(F.col("layout") == F.xxhash64(F.lit(layout.fields())),
                       layout.read(F.col("record"))).otherwise(turns)

    def render(turn: Column) -> Column:
        head = F.concat(F.lit(TURN_START), F.url_encode(turn["role"]), F.lit("\n"))
        text = escape(turn["text"])
        trained = F.when(turn["role"] == TRAINED_ROLE, F.length(text)).otherwise(0)
        return F.struct(F.concat(head, text, F.lit(TURN_END)).alias("text"),
                        F.struct(F.length(head).alias("skipped"), trained.alias("trained")).alias("mask"))

    return (marked.withColumn("_turns", F.transform(turns, render))
            .withColumns({"formatted": F.array_join("_turns.text", ""), "loss_mask": F.col("_turns.mask")})
            .drop("record", "_turns"))


def read_turns(formatted: Column, loss_mask: Column) -> Column:
    """Role, text and trained text of every turn of a formatted chat, unescaped."""
    def turn(part: Column, mask: Column) -> Column:
        return bind(F.instr(part, "\n"), lambda line: F.struct(
            F.url_decode(F.substring(part, F.lit(len(TURN_START) + 1), line - len(TURN_START) - 1)).alias("role"),
            unescape(F.substring(part, line + 1, F.length(part))).alias("text"),
            unescape(F.substring(part, mask["skipped"] + 1, mask["trained"])).alias("trained")))

    parts = F.filter(F.split(formatted, r"<\|im_end\|>\n", -1), lambda part: part != "")
    return F.zip_with(parts, loss_mask, turn)
