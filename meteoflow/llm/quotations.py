"""Conversations in reply order, without the quotations of earlier messages that replies carry along.

Replies in mail and forum threads repeat earlier messages behind ``>`` marks. Quoted lines are
gathered into passages by their nesting level; passages and their lines are normalised and hashed.
Joined with the hashes of what earlier messages hold, they tell which message is answered, and
which quoted lines only repeat it.
Following these links to their start gives the threads of a conversation.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meteoflow.session import read_table, work_dir

_MARKS = re.compile(r"[ \t]*(?:>[ \t]?)+")
_LETTERS = re.compile(r"[\W_]+")
# The line that mail programs put above a quotation, in English, German, French and Spanish.
_INTRODUCTION = re.compile(r"\s*(?:on\b.+\bwrote|am\b.+\bschrieb.*|le\b.+\ba écrit|el\b.+\bescribió)\s*:\s*", re.I)
_MESSAGE = "struct<parts:array<string>,says:array<bigint>,quotes:array<struct<first:int,last:int,level:int,hash:bigint>>>"
_BLANKS = "".join(c for c in map(chr, range(0x3001)) if c.isspace())


@dataclass
class Passage:
    """Quoted lines of one level without a blank line between them, as ``(first part, last part, text)``."""

    level: int
    lines: list[tuple[int, int, str]]

    def spans(self) -> Iterator[tuple[int, int, set[int]]]:
        """The parts that the passage and each of its lines take up, with their hashes."""
        yield self.lines[0][0], self.lines[-1][1], passage_hashes("\n".join([said for _, _, said in self.lines]), by_line=False)
        if len(self.lines) > 1:
            for first, last, said in self.lines:
                yield first, last, passage_hashes(said)


def parse_message(text: str | None) -> tuple[list[str], set[str], list[Passage]]:
    """The parts of a message in order, the texts it says itself, and the passages it quotes.

    A part is a run of its own lines, the introduction of a quotation, or one quoted line. An
    introduction belongs to the line after it, and a quoted blank line to the one before it.
    """
    parts: list[list[str]] = []
    runs: list[list[str]] = []
    said_alone: list[str] = []
    passages: list[Passage] = []
    before = -2
    for line in (text or "").split("\n"):
        marks = _MARKS.match(line)
        level = marks[0].count(">") if marks else 0
        said = line[marks.end() :].strip() if marks else line
        if not level:
            if before:
                parts.append([])
                runs.append([])
            parts[-1].append(line)
            runs[-1].append(line)
            said_alone.append(line)
        elif not said:
            if passages and passages[-1].lines[-1][1] == len(parts) - 1:
                first, _, quoted = passages[-1].lines[-1]
                passages[-1].lines[-1] = (first, len(parts), quoted)
            parts.append([line])
            level = -1
        else:
            first = len(parts)
            if before == 0 and _INTRODUCTION.fullmatch(parts[-1][-1]):
                said_alone.pop()
                if len(parts[-1]) > 1:
                    parts.append([parts[-1].pop()])
                first = len(parts) - 1
            parts.append([line])
            if level != before:
                passages.append(Passage(level, []))
            passages[-1].lines.append((first, len(parts) - 1, said))
        before = level
    return ["\n".join(p) for p in parts], {"\n".join(r).strip() for r in (*runs, said_alone)}, passages


def passage_hashes(text: str, by_line: bool = True) -> set[int]:
    """Hashes of a passage and of its lines, by letters and digits alone."""
    import xxhash

    plain = {_LETTERS.sub("", part.lower()) for part in (text, *(text.split("\n") if by_line else ()))} - {""}
    return {xxhash.xxh3_64_intdigest(p.encode("utf-8", "replace")) - (1 << 63) for p in plain}


def _parsed(texts: pa.Array) -> pa.Array:
    rows = []
    for text in texts.to_pylist():
        parts, own, passages = parse_message(text)
        says = {h for said in own for part in re.split(r"\n\s*\n", said) for h in passage_hashes(part)}
        quotes = [{"first": a, "last": b, "level": p.level, "hash": h} for p in passages for a, b, hashes in p.spans() for h in hashes]
        rows.append({"parts": parts, "says": sorted(says), "quotes": quotes})
    hashed = pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32()), ("level", pa.int32()), ("hash", pa.int64())]))
    return pa.array(rows, pa.struct([("parts", pa.list_(pa.string())), ("says", pa.list_(pa.int64())), ("quotes", hashed)]))


def reply_threads(messages: DataFrame) -> DataFrame:
    """Rows ``(conv_id, turn, role, text, reply_to, thread)`` without repeated quotations.

    A quoted passage or line is left out of ``text`` only if an earlier message of the conversation
    holds it with fewer marks, so whatever is left out can be read there. Quotations from elsewhere,
    forwarded text and other lines that begin with ``>`` stay as they are.

    ``reply_to`` is the turn answered: the latest of those that first held a passage quoted at the
    lowest level found. ``thread`` is the turn that the chain of answers starts from; by ``thread``
    and ``turn`` every reply follows what it answers. A message that quotes nothing known starts a
    thread. ``messages`` needs ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    ignored, repeated rows are kept, a null text is empty, and rows without conversation or turn
    link to nothing.
    """
    spark, path = messages.sparkSession, work_dir(messages.sparkSession, "messages")
    parsed = messages.select("conv_id", "turn", "role", F.monotonically_increasing_id().alias("row"), F.arrow_udf(_parsed, _MESSAGE)("text").alias("m"))
    parsed.select("conv_id", "turn", "role", "row", "m.*").write.option("compression", "zstd").parquet(path)
    parsed = spark.read.parquet(path)
    quoted = parsed.select("conv_id", "turn", "row", F.explode("quotes").alias("q")).select("conv_id", "turn", "row", "q.*")
    said = parsed.select("conv_id", "turn", F.explode("says").alias("hash")).select("conv_id", "hash", F.lit(0).alias("level"), "turn")
    held = said.unionByName(quoted.select("conv_id", "hash", "level", "turn")).groupBy("conv_id", "hash", "level").agg(F.min("turn").alias("turn"))
    fewer_marks = Window.partitionBy("conv_id", "hash").orderBy("level").rowsBetween(Window.unboundedPreceding, -1)
    origins = held.select("conv_id", "hash", "level", F.min("turn").over(fewer_marks).alias("origin")).where("origin is not null")
    path = work_dir(spark, "quotations")
    (
        quoted.join(origins, ["conv_id", "hash", "level"])
        .where("origin < turn")
        .groupBy("conv_id", "turn", "row")
        .agg(F.max(F.struct(-F.col("level"), "origin")).alias("nearest"), F.flatten(F.collect_list(F.sequence("first", "last"))).alias("known"))
        .write.parquet(path)
    )
    found = spark.read.schema("conv_id long, turn long, row long, nearest struct<level:int,origin:long>, known array<int>").parquet(path)
    links = found.groupBy("conv_id", "turn").agg(F.max("nearest")["origin"].alias("reply_to"))

    threads, moved = links.withColumn("thread", F.col("reply_to")), True
    while moved:  # each round doubles the length of the chains followed
        path = work_dir(spark, "threads")
        threads.write.parquet(path)
        threads = spark.read.schema("conv_id long, turn long, reply_to long, thread long").parquet(path)
        above = threads.select("conv_id", F.col("turn").alias("thread"), F.col("thread").alias("higher"))
        further = threads.join(above, ["conv_id", "thread"], "left")
        moved = not further.where("higher is not null").isEmpty()
        if moved:
            threads = further.select("conv_id", "turn", "reply_to", F.coalesce("higher", "thread").alias("thread"))
    places = F.sequence(F.lit(0), F.size("parts") - 1)
    kept = F.when(F.col("known").isNull(), F.col("parts")).otherwise(F.transform(F.array_except(places, "known"), lambda i: F.get("parts", i)))
    return (
        parsed.join(found.select("row", "known"), "row", "left")
        .join(threads, ["conv_id", "turn"], "left")
        .select("conv_id", "turn", "role", F.btrim(F.array_join(kept, "\n"), F.lit(_BLANKS)).alias("text"), "reply_to", F.coalesce("thread", "turn").alias("thread"))
    )


def conversation_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    """All conversations in reply order, without repeated quotations."""
    return reply_threads(read_table(spark, data_dir, "conversations"))
