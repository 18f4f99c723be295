"""Generate a small training set for the PII tagger, for users without labelled data.

The tagger only uses word shapes, so all values are synthetic and generated from templates:
``9`` is a digit, ``n`` a number up to 255, ``h`` a hexadecimal digit, ``w`` a lowercase word,
``W`` a capitalised word and ``U`` an uppercase word. All other characters are literals.
"""

from __future__ import annotations

import random
import string

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

PII_TEMPLATES = {
    "email": (
        "w@w.w",
        "w.w@w.w",
        "W.W@w.w.w",
        "w_wn@w.w",
        "w.n@w9.w.w",
        "w+w@w-w.w",
        "wn@w.w.w",
        "U@U.U",
        "U.n@U9.U.U",
        "w [at] w [dot] w",
        "w.w [at] w.w",
        "w(at)w.w",
    ),
    "ip": (
        "n.n.n.n",
        "n.n.n.n",
        "n.n.9.9",
        "hhhh:hhh:hhhh:hhhh:hh:hhhh:hhh:hhhh",
        "hhhh:hhh::hh:hhhh",
    ),
    "card": (
        "9999999999999999",
        "999999999999999",
        "9999 9999 9999 9999",
        "9999-9999-9999-9999",
        "9999 999999 99999",
    ),
    "phone": (
        "+9 (999) 999-9999",
        "+9-999-999-9999",
        "+99 99 9999 9999",
        "+99 9 99 99 99 99",
        "+99 999 9999999",
        "+99999999999",
        "(999) 999-9999",
        "999-999-9999",
        "999.999.9999",
        "9-999-999-9999",
        "999 9999 9999",
        "9999/9999999",
    ),
}

# Hard negatives that resemble PII: dates, amounts, versions, ids and URLs.
NON_PII_TEMPLATES = (
    "9",
    "99",
    "999",
    "9999",
    "99999",
    "99999999",
    "9.9",
    "9.99",
    "9.99.9",
    "v9.9.9",
    "99%",
    "$9,999.99",
    "9,999,999",
    "9 999 999",
    "9999-99-99",
    "99/99/9999",
    "99.99.9999",
    "99:99",
    "99:99:99",
    "9999-9999",
    "999-999",
    "9999 9999",
    "9999, 9999, 9999, 9999",
    "(9999)",
    "(99)",
    "[n]",
    "+9",
    "+9.9%",
    "-n",
    "n n n",
    "U-n",
    "999-9-99-999999-9",
    "@w",
    "#w",
    "w.w",
    "w_w",
    "w://w.w/w",
    "[w]",
    "(w)",
    "|",
    "=",
    "-",
    "U9U99U",
    "w=" + "h" * 18,
    '"' + "h" * 40 + '"',
)

_ENDINGS = ("",) * 12 + (
    ".",
    ",",
    ".",
    ",",
    ":",
    ";",
    "!",
    "?",
    "!!",
    "...",
    '"',
    "***",
    "###",
)


def generate_labelled_examples(
    spark: SparkSession, count: int = 1500, seed: int = 0
) -> DataFrame:
    """Generate ``count`` lines of ``text``, labelled with their PII ``spans`` (kind, start, end)."""
    rng = random.Random(seed)
    span_type = pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
    schema = pa.schema({"text": pa.string(), "spans": pa.list_(span_type)})
    examples = [_generate_example(rng) for _ in range(count)]
    return spark.createDataFrame(pa.Table.from_pylist(examples, schema))


def _generate_example(rng: random.Random) -> dict:
    text, spans = "", []
    word_templates = rng.choice(["wwwwW", "wwwwW", "wwwwW", "wWU", "U"])
    for _ in range(rng.randint(1, 10)):
        draw = rng.random()
        if draw < 0.15:
            kind = rng.choice(list(PII_TEMPLATES))
            value = _fill_template(rng.choice(PII_TEMPLATES[kind]), rng)
            spans.append(
                {"kind": kind, "start": len(text), "end": len(text) + len(value)}
            )
        else:
            value = _fill_template(
                rng.choice(NON_PII_TEMPLATES if draw < 0.35 else word_templates), rng
            )
        text += f"{value}{rng.choice(_ENDINGS)} "
    return {"text": text, "spans": spans}


def _fill_template(template: str, rng: random.Random) -> str:
    def generate_word() -> str:
        return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(1, 12)))

    generators = {
        "9": lambda: rng.choice(string.digits),
        "n": lambda: str(rng.randrange(256)),
        "h": lambda: rng.choice("0123456789abcdef"),
        "w": generate_word,
        "W": lambda: generate_word().title(),
        "U": lambda: generate_word().upper(),
    }
    return "".join(
        generators[char]() if char in generators else char for char in template
    )
