"""Formatting chat records of any known layout into training text.

Data sets store conversations in different shapes: prompt and response,
instruction and output, or lists of messages under several names.  The nested
field paths of each record are hashed; the hash selects a declarative mapping
that turns the record into canonical turns of (role, text).

A template then writes the turns as one text.  Control strings that occur
inside a role or text get a backslash after their first character, which
``unescaped`` takes out again, so no text can forge a turn.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordflow.llm.columns import named, with_columns

TURN_START, ROLE_END, TURN_END = "<|im_start|>", "\n", "<|im_end|>\n"
#: Strings that chat tokenizers read as marks, without their first character.
CONTROL_TAILS = [r"\|im_start\|>", r"\|im_end\|>", r"\|endoftext\|>", r"/?s>", r"/?INST\]", r"/?SYS>"]
ESCAPABLE = rf"([<\[])(\\*)({'|'.join(CONTROL_TAILS)})"
ESCAPED = rf"([<\[])\\(\\*)({'|'.join(CONTROL_TAILS)})"
TURNS = "array<struct<role:string,text:string>>"
LEARNED_ROLE = "assistant"


@dataclass(frozen=True)
class MessageList:
    """A layout that keeps a list of messages under one field."""

    name: str
    field: str
    role: str
    text: str
    roles: tuple[tuple[str, str], ...] = ()

    def shapes(self) -> list[str]:
        first, second = sorted([self.role, self.text])
        return [f"{{{self.field}:[{{{fields}}}]}}" for fields in (f"{first},{second}", first, second)] + [
            f"{{{self.field}:[]}}"]

    def turns(self, record: Column) -> Column:
        kind = f"array<struct<`{self.role}`:string,`{self.text}`:string>>"

        def turn(message: Column) -> Column:
            role = message[self.role]
            for theirs, ours in self.roles:
                role = F.when(message[self.role] == theirs, ours).otherwise(role)
            return F.struct(role.alias("role"), message[self.text].alias("text"))

        return F.transform(F.try_variant_get(record, f"$.{self.field}", kind), turn)


@dataclass(frozen=True)
class Fields:
    """A layout with one field for each turn, in order: (role, field).  Fields
    of the same role in a row are joined by a blank line; a field named in
    ``optional`` may be missing."""

    name: str
    fields: tuple[tuple[str, str], ...]
    optional: tuple[str, ...] = ()

    def shapes(self) -> list[str]:
        found = [[]]
        for field in sorted(f for _, f in self.fields):
            found = [s + [field] for s in found] + ([s for s in found] if field in self.optional else [])
        return [f"{{{','.join(s)}}}" for s in found]

    def turns(self, record: Column) -> Column:
        parts: list[tuple[str, list[Column]]] = []
        for role, field in self.fields:
            value = F.try_variant_get(record, f"$.{field}", "string")
            if parts and parts[-1][0] == role:
                parts[-1][1].append(F.when(value != "", value))
            else:
                parts.append((role, [value]))
        turns = [F.struct(F.lit(role).alias("role"),
                          (values[0] if len(values) == 1 else F.concat_ws("\n\n", *values)).alias("text"))
                 for role, values in parts]
        return F.filter(F.array(*turns), lambda t: (t["role"] != "system") | t["text"].isNotNull())


LAYOUTS = [
    MessageList("messages", "messages", "role", "content"),
    MessageList("turns", "turns", "role", "text"),
    MessageList("conversations", "conversations", "from", "value", (("human", "user"), ("gpt", "assistant"))),
    Fields("prompt", (("system", "system"), ("user", "prompt"), ("assistant", "response")), ("system",)),
    Fields("completion", (("user", "prompt"), ("assistant", "completion"))),
    Fields("question", (("user", "question"), ("assistant", "answer"))),
    Fields("instruction", (("system", "system"), ("user", "instruction"), ("user", "input"),
                           ("assistant", "output")), ("system", "input")),
]


def field_paths(record: Column) -> Column:
    """The nested field names of a variant, sorted, without types:
    ``{messages:[{content,role}]}``."""
    text = F.schema_of_variant(record)
    for pattern, to in ((r"OBJECT<", "{"), (r"ARRAY<", "["), (r": (?![\[{])[A-Z][A-Z0-9_]*(\([0-9,]*\))?", ""),
                        (r"\[[A-Z][A-Z0-9_]*(\([0-9,]*\))?>", "[>"), (r": ", ":"), (r", ", ",")):
        text = F.regexp_replace(text, pattern, to)
    # Closing brackets follow from the opening ones; both sides drop them.
    return F.regexp_replace(text, ">", "")


def fingerprint(paths: Column) -> Column:
    """64-bit hash of a record's field paths."""
    return F.xxhash64(paths)


def escaped(text: Column) -> Column:
    """The text with a backslash inside every control string."""
    return F.regexp_replace(text, ESCAPABLE, r"$1\\$2$3")


def unescaped(text: Column) -> Column:
    """The inverse of ``escaped``."""
    return F.regexp_replace(text, ESCAPED, r"$1$2$3")


def _escaped_role(role: Column) -> Column:
    return escaped(F.replace(F.replace(role, F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n")))


def _unescaped_role(role: Column) -> Column:
    # A doubled backslash is set aside while the newlines are put back.
    return F.array_join(F.transform(F.split(unescaped(role), r"\\\\", -1),
                                    lambda p: F.replace(p, F.lit("\\n"), F.lit("\n"))), "\\")


def formatted_chats(records: DataFrame, *, record: str = "record", layouts: list = LAYOUTS) -> DataFrame:
    """Format every row's JSON record.

    Returns the rows with ``layout`` (the mapping used), ``segments`` (array
    of (text, learned): the pieces of the training text; ``learned`` marks what
    the model is trained to write) and ``formatted`` (the pieces joined);
    columns of these names are replaced.  Null roles and texts count as empty.
    A record that is null, not JSON or of an unknown layout gets nulls; one
    without turns an empty text.  Repeated rows are formatted alike.
    """
    parsed = F.try_parse_json(named(record))
    shapes = {}
    for layout in layouts:
        for shape in layout.shapes():
            shapes.setdefault(shape.replace("}", "").replace("]", ""), layout)
    prints = fingerprint(field_paths(F.col("parsed_record")))
    layout_name, turns = F.lit(None).cast("string"), F.lit(None).cast(TURNS)
    for layout in layouts:
        own = [fingerprint(F.lit(shape)) for shape, kept in shapes.items() if kept is layout]
        fits = F.lit(False)
        for known in own:
            fits = fits | (F.col("fingerprint_of_record") == known)
        layout_name = F.when(fits, layout.name).otherwise(layout_name)
    for layout in layouts:
        turns = F.when(F.col("layout") == layout.name, layout.turns(F.col("parsed_record"))).otherwise(turns)

    def pieces(turn: Column) -> Column:
        role, text = F.coalesce(turn["role"], F.lit("")), F.coalesce(turn["text"], F.lit(""))
        piece = lambda t, learned: F.struct(t.alias("text"), learned.alias("learned"))
        head = F.concat(F.lit(TURN_START), _escaped_role(role), F.lit(ROLE_END))
        return F.array(piece(head, F.lit(False)), piece(escaped(text), role == LEARNED_ROLE),
                       piece(F.lit(TURN_END), F.lit(False)))

    kept = [c for c in records.columns if c.lower() not in ("layout", "segments", "formatted")]
    rows = records.select(F.struct(*[named(c) for c in kept]).alias("row"), parsed.alias("parsed_record"))
    mapped = (rows.withColumn("fingerprint_of_record", prints).withColumn("layout", layout_name)
              .withColumn("segments", F.flatten(F.transform(turns, pieces))))
    texts = F.transform("segments", lambda s: s["text"])
    return mapped.select(*[F.col("row")[c].alias(c) for c in kept], "layout", "segments",
                         F.array_join(texts, "").alias("formatted"))


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) that a formatted text holds."""
    turns = F.split(formatted, TURN_END.replace("|", r"\|"), -1)
    whole = F.slice(turns, F.lit(1), F.size(turns) - 1)

    def turn(piece: Column) -> Column:
        end = F.instr(piece, ROLE_END)
        start = len(TURN_START)
        return F.struct(_unescaped_role(F.substring(piece, F.lit(start + 1), end - start - 1)).alias("role"),
                        unescaped(F.substring(piece, end + 1, F.length(piece))).alias("text"))

    return F.transform(whole, turn)


def learned_text(segments: Column) -> Column:
    """Everything the model is trained to write, in order, unescaped."""
    learned = F.filter(segments, lambda s: s["learned"])
    return F.array_join(F.transform(learned, lambda s: unescaped(s["text"])), "")


def chat_digests(chats: DataFrame) -> DataFrame:
    """Fingerprints of formatted chats, taken from the formatted text: number
    and digest of the turns, length and digest of the learned text, and length
    of the whole."""
    said = F.transform(read_turns(F.col("formatted")), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    read = with_columns(chats, said=said, learned=learned_text(F.col("segments")))
    return read.select(
        "conv_id", F.size("said").cast("bigint").alias("n_turns"), F.sha2(F.array_join("said", ""), 256).alias("turns_sha256"),
        F.length("learned").cast("bigint").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"), "layout")
