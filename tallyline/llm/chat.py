"""Chat formatting with a template treated as a black box.

A template is any function from a list of turns to text. To learn which part of
the output belongs to which turn, the conversation is rendered turn by turn and
each output is compared with the one before: what was added is the new turn's
span. A template that changes what it wrote earlier is detected by the same
comparison. Inside a span the text itself is found by rendering the turn with
two different one-character texts, whose outputs differ exactly where the text
begins. The spans of the assistant's texts are the loss mask.

The default template marks turns by control strings, and control strings within
roles and texts are escaped so that they can be read back.

Defined results: turns are ordered by ``turn`` (NULL first), ties by role and
text, repeated rows stay; a NULL role or text counts as empty; rows without a
``conv_id`` form one conversation; other columns are left out.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Callable, Iterator
from hashlib import sha256
from os.path import commonprefix

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

Turn = tuple[str, str]  # role, text

CONTROL = r"/?s>|/?(?:INST|ROLE)\]"
RAW = re.compile(rf"([<\[])(\\*)({CONTROL})")
ESCAPED = re.compile(rf"([<\[])\\(\\*)({CONTROL})")
WRITTEN = re.compile(r"<s>\[ROLE\](.*?)\[/ROLE\](.*?)</s>", re.DOTALL)
FORMATTED = ("formatted string, spans array<struct<start:int,end:int,text_start:int,text_end:int,trained:boolean>>, "
             "rewrites boolean")


def escape(text: str) -> str:
    """Put a backslash into every control string; escaped ones get one more."""
    return RAW.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    return ESCAPED.sub(r"\1\2\3", text)


@functools.lru_cache(maxsize=1024)
def _marked(role: str, text: str) -> str:
    return f"<s>[ROLE]{escape(role)}[/ROLE]{escape(text)}</s>"


def render_marked(turns: list[Turn]) -> str:
    """The default template."""
    return "".join(_marked(*turn) for turn in turns)


def read_turns(formatted: str) -> list[Turn]:
    """The turns that ``render_marked`` was given."""
    return [(unescape(role), unescape(text)) for role, text in WRITTEN.findall(formatted)]


def locate_turns(turns: list[Turn], render: Callable[[list[Turn]], str]) -> tuple[str, list[tuple[int, int, int, int]], bool]:
    """The rendered conversation, the span of each turn and of its text, and
    whether the template rewrites history. If it does, an earlier turn keeps
    what was not rewritten and the new turn owns the rest."""
    output, spans, rewrites = render([]), [], False
    for k, (role, _) in enumerate(turns):
        before, output = output, render(turns[:k + 1])
        start = len(before)
        if not output.startswith(before):
            start, rewrites = len(commonprefix([before, output])), True
            spans = [tuple(min(x, start) for x in span) for span in spans]
        one, two = (render([*turns[:k], (role, sign)]) for sign in "01")
        text_start = len(commonprefix([one, two]))
        spans.append((start, len(output), text_start, len(output) - (len(one) - text_start - 1)))
    return output, spans, rewrites


def format_conversations(turns: DataFrame, render: Callable[[list[Turn]], str] = render_marked,
                         trained: str = "assistant") -> DataFrame:
    """One row per conversation of ``turns`` (conv_id, turn, role, text): the
    formatted text, the turns' spans in code points, with ``trained`` where the
    text is under the loss mask, and whether the template rewrites history."""

    @F.pandas_udf(FORMATTED)
    def rendered(roles: pd.Series, texts: pd.Series) -> pd.DataFrame:
        found = []
        for names, said in zip(roles, texts):
            output, spans, rewrites = locate_turns([*zip(names, said)], render)
            found.append((output, [{"start": a, "end": b, "text_start": c, "text_end": d, "trained": role == trained}
                                   for role, (a, b, c, d) in zip(names, spans)], rewrites))
        return pd.DataFrame(found, columns=["formatted", "spans", "rewrites"])

    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    whole = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("_turns"))
    return whole.select("conv_id", rendered("_turns.role", "_turns.text").alias("_out")).select("conv_id", "_out.*")


READ = T.StructType([T.StructField("n_turns", T.LongType()), T.StructField("turns_sha256", T.StringType()),
                     T.StructField("loss_chars", T.LongType()), T.StructField("loss_sha256", T.StringType())])


@F.pandas_udf(READ)
def read_back(formatted: pd.Series, spans: pd.Series) -> pd.DataFrame:
    """What the default template's output holds: its turns, and the unescaped
    texts under the loss mask."""
    def digests() -> Iterator[tuple[int, str, int, str]]:
        for output, marks in zip(formatted, spans):
            turns = read_turns(output)
            loss = "".join(unescape(output[m["text_start"]:m["text_end"]]) for m in marks if m["trained"])
            said = "".join(f"{role}\n{text}\n" for role, text in turns)
            yield len(turns), sha256(said.encode()).hexdigest(), len(loss), sha256(loss.encode()).hexdigest()

    return pd.DataFrame(digests(), columns=READ.names)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Counts and digests of every conversation, read back from its formatted text."""
    done = format_conversations(turns).withColumn("_read", read_back("formatted", "spans"))
    return done.select("conv_id", "_read.*", F.length("formatted").cast("long").alias("formatted_chars"))
