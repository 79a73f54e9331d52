"""Chat formatting: records of many layouts become one marked-up text with a loss mask.

A record is a JSON object.  The set of its nested field paths is hashed to a
fingerprint, which selects one of the declared layouts; the layout says where
turns, roles and texts are.  New layouts are added as data, not as code.
"""

from __future__ import annotations

import hashlib
import json
import re
from dataclasses import dataclass
from itertools import combinations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Layout:
    """Where a record keeps its turns.

    Either ``turns`` names a list whose items have ``role`` and ``text`` fields,
    or ``fields`` lists (role, names of top-level fields) in speaking order;
    fields of one turn are joined by a blank line, missing or empty ones skipped.
    """

    name: str
    turns: str = ""
    role: str = ""
    text: str = ""
    fields: tuple[tuple[str, tuple[str, ...]], ...] = ()
    optional: tuple[str, ...] = ()

    def path_sets(self):
        if self.turns:
            yield {f"{self.turns}[]"}  # an empty list
            yield {f"{self.turns}[].{self.role}", f"{self.turns}[].{self.text}"}
        else:
            every = {name for _, names in self.fields for name in names}
            for n in range(len(self.optional) + 1):
                for absent in combinations(self.optional, n):
                    yield every - set(absent)

    def read(self, record: dict) -> list[tuple[str, str]]:
        if self.turns:
            said = [(plain(t.get(self.role)), plain(t.get(self.text))) for t in record[self.turns]]
            return [(ROLES.get(role, role), text) for role, text in said]
        return [(role, "\n\n".join(filter(None, (plain(record.get(n)) for n in names)))) for role, names in self.fields
                if any(n in record for n in names)]


def plain(value) -> str:
    """A field's text: empty for null, JSON for what isn't text, and no half of a surrogate pair alone."""
    text = value if isinstance(value, str) else "" if value is None else json.dumps(value, ensure_ascii=False)
    return re.sub("[\ud800-\udfff]", "\ufffd", text)


#: Other names that layouts use for the roles.
ROLES = {"human": "user", "gpt": "assistant", "bot": "assistant"}

LAYOUTS = (
    Layout("messages", turns="messages", role="role", text="content"),
    Layout("speakers", turns="conversations", role="from", text="value"),
    Layout("prompt_response", fields=(("system", ("system",)), ("user", ("prompt",)), ("assistant", ("response",))), optional=("system",)),
    Layout("prompt_completion", fields=(("user", ("prompt",)), ("assistant", ("completion",)))),
    Layout("instruction", fields=(("user", ("instruction", "input")), ("assistant", ("output",))), optional=("input",)),
)


def field_paths(value, at: str = "") -> set[str]:
    """Paths of all leaves: ``a.b`` for nested objects, ``a[]`` for items of lists."""
    if isinstance(value, dict) and value:
        return set().union(*(field_paths(v, f"{at}.{k}" if at else k) for k, v in value.items()))
    if isinstance(value, list):
        return set().union(*(field_paths(v, f"{at}[]") for v in value)) or {f"{at}[]"}
    return {at}


def fingerprint(paths: set[str]) -> str:
    return hashlib.blake2b("\n".join(sorted(paths)).encode(), digest_size=8).hexdigest()


BY_FINGERPRINT = {fingerprint(paths): layout for layout in LAYOUTS for paths in layout.path_sets()}


def layout_of(record: dict) -> Layout | None:
    """The layout with the record's fields.  If there is none, fields that a layout doesn't know, such as an id, are left aside."""
    paths = field_paths(record)
    found = BY_FINGERPRINT.get(fingerprint(paths))
    if found:
        return found
    for layout in LAYOUTS:
        if BY_FINGERPRINT.get(fingerprint(paths & set().union(*layout.path_sets()))) is layout:
            # A list of turns may also hold things that aren't turns.
            return layout if not layout.turns or all(isinstance(t, dict) for t in record[layout.turns]) else None
    return None

#: A control string of the template, with any backslashes that escaping has put after its first character.
_CONTROL = re.compile(r"([\[<])(\\*)(/?(?:INST\]|s>))")
_ESCAPED = re.compile(r"([\[<])\\(\\*/?(?:INST\]|s>))")
_TURN = re.compile(r"\[INST\] (.*?) \[/INST\](.*?)</s>", re.DOTALL)


def escape(text: str) -> str:
    """Put one backslash into every control string, so that a text can't close its own turn."""
    return _CONTROL.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2", text)


def render(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The marked-up text, and the (start, end) of each assistant text in it, in characters."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = f"[INST] {escape(role)} [/INST]", escape(text)
        at += len(head)
        if role == "assistant":
            spans.append((at, at + len(body)))
        at += len(body) + 4
        parts += [head, body, "</s>"]
    return "".join(parts), spans


def parse(formatted: str) -> list[tuple[str, str]]:
    """The turns that ``render`` was given."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def format_records(records: DataFrame, id_col: str = "conv_id", part_col: str = "part", record_col: str = "record") -> DataFrame:
    """Format every record; a long conversation may come as several records, ordered by ``part``.

    Returns ``conv_id``, ``part``, ``layout``, ``formatted`` and ``loss`` (starts
    and ends of the texts to learn from).  A null, broken or empty record, or one
    of an undeclared layout, gives a null layout and an empty text, so that it
    can be found.  Null and missing roles and texts count as empty, numbers and
    objects as their JSON, and fields that no layout names are ignored.  Other
    columns are not read.
    """
    def run(batches):
        for batch in batches:
            names, texts, losses = [], [], []
            for raw in batch.column(2).to_pylist():
                try:
                    record = json.loads(raw or "null")
                    layout = layout_of(record) if isinstance(record, dict) else None
                    text, spans = render(layout.read(record)) if layout else ("", [])
                except (ValueError, RecursionError):     # broken, or nested too deep to be a conversation
                    layout, text, spans = None, "", []
                names.append(layout and layout.name)
                texts.append(text)
                losses.append([{"start": a, "end": b} for a, b in spans])
            yield pa.RecordBatch.from_arrays([
                batch.column(0), batch.column(1), pa.array(names, pa.string()), pa.array(texts, pa.string()),
                pa.array(losses, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))],
                ["conv_id", "part", "layout", "formatted", "loss"])

    return records.select(F.col(id_col).cast("long"), F.col(part_col).cast("long"), F.col(record_col).cast("string")).mapInArrow(
        run, "conv_id long, part long, layout string, formatted string, loss array<struct<start:long,end:long>>")


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Read formatted conversations back and return counts and checksums of each.

    A conversation's records are hashed one after another as they arrive in
    order, so its length does not matter for memory.
    """
    def fresh(conv):
        return {"conv_id": conv, "n_turns": 0, "turns": hashlib.sha256(), "loss_chars": 0, "loss": hashlib.sha256(), "formatted_chars": 0}

    def rows(done):
        return pa.RecordBatch.from_pylist([{**d, "turns": d["turns"].hexdigest(), "loss": d["loss"].hexdigest()} for d in done], schema=pa.schema(
            [("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns", pa.string()), ("loss_chars", pa.int64()), ("loss", pa.string()), ("formatted_chars", pa.int64())])).rename_columns(
            ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    def run(batches):
        now = None
        for batch in batches:
            done = []
            for conv, text, loss in zip(*(c.to_pylist() for c in batch.columns)):
                if now is None or now["conv_id"] != conv:
                    done += [now] if now else []
                    now = fresh(conv)
                for role, said in parse(text):
                    now["turns"].update(f"{role}\n{said}\n".encode())
                    now["n_turns"] += 1
                for span in loss:
                    learnt = unescape(text[span["start"]: span["end"]])
                    now["loss"].update(learnt.encode())
                    now["loss_chars"] += len(learnt)
                now["formatted_chars"] += len(text)
            yield rows(done)
        if now:
            yield rows([now])

    return (formatted.repartition("conv_id").sortWithinPartitions("conv_id", "part").select("conv_id", "formatted", "loss").mapInArrow(
        run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"))
