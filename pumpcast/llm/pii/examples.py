"""Synthetic training data for the PII tagger, for corpora without hand-labelled examples.

Synthetic PII in many formats, and hard negatives that only resemble PII, are inserted into corpus
passages, so the tagger learns both the formats and their surrounding context.
"""

import random
import re
import string

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pumpcast.llm.pii.patterns import find_pattern_spans
from pumpcast.llm.support.columns import text_or_empty
from pumpcast.llm.support.rows import hash_sample

NUM_EXAMPLES = 1_500
CONTEXT_CHARS = 160

# Template placeholders: `#` is a digit, `%` a number up to 255, `~` a name and `^` a hex digit.
PII_TEMPLATES = {
    "email": (
        "~@~.com",
        "~.~@~.~.org",
        "~.##@~#.~.com",
        "~_~##@~-~.net",
        "~ [at] ~ [dot] com",
        "~.~ [at] ~.org",
        "~[at]~[dot]net",
        "~(at)~.com",
        "~.~ (at) ~ (dot) org",
    ),
    "ip": ("%.%.%.%", "%[.]%[.]%[.]%", "%.%.%[.]%"),
    "card": (
        "################",
        "###############",
        "#### #### #### ####",
        "####-####-####-####",
        "####.####.####.####",
        "#### ###### #####",
    ),
    "phone": (
        "+# (###) ###-####",
        "+## ## #### ####",
        "+###########",
        "(###) ###-####",
        "(##) #####-####",
        "###-###-####",
        "###.###.####",
    ),
}
HARD_NEGATIVE_TEMPLATES = (
    "#",
    "%",
    "####",
    "(####)",
    "########",
    "##########",
    "#############",
    "####-##-##",
    "##.##.####",
    "##/##/####",
    "####-####",
    "##:##:##",
    "#,###,###.##",
    "% % % %",
    "+##",
    "version #.#.",
    "v#.##.#",
    "###-#-##-######-#",
    "@~",
    "at ~",
    "(~)",
    "[~]",
    "www.~.com",
    '"' + "^" * 40 + '"',
)

LABELLED_SPAN_TYPE = pa.struct(
    [("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]
)
LABELLED_SCHEMA = pa.schema(
    [("text", pa.string()), ("spans", pa.list_(LABELLED_SPAN_TYPE))]
)


def labelled_examples(docs_df: DataFrame, count: int = NUM_EXAMPLES) -> DataFrame:
    """Generate `count` rows of `text` and `spans` from up to `count` short passages of `docs_df`."""
    max_start = F.greatest(F.length("text") - CONTEXT_CHARS, F.lit(1))
    start = F.pmod(F.xxhash64("text"), max_start).cast("int") + 1
    passages_df = docs_df.select(text_or_empty("text").alias("text")).select(
        F.substring("text", start, CONTEXT_CHARS).alias("passage")
    )
    contexts = [
        row.passage for row in hash_sample(passages_df, count, "passage").collect()
    ]
    # Drop passages that already contain PII, since it would be mislabelled as ordinary text.
    contexts = [context for context in contexts if not find_pattern_spans(context)] or [
        ""
    ]
    rng = random.Random(0)
    rows = [_generate_example(contexts[i % len(contexts)], rng) for i in range(count)]
    return docs_df.sparkSession.createDataFrame(
        pa.Table.from_pylist(rows, LABELLED_SCHEMA)
    )


def _generate_example(context: str, rng: random.Random) -> dict:
    parts = [(word, None) for word in context.split(" ")]
    for _ in range(rng.randint(1, 4)):
        kind = rng.choice([*PII_TEMPLATES, None, None, None])
        value = _fill_template(
            rng.choice(PII_TEMPLATES.get(kind, HARD_NEGATIVE_TEMPLATES)), rng
        )
        parts.insert(rng.randint(0, len(parts)), (value, kind))

    text, spans = "", []
    for value, kind in parts:
        if kind:
            spans.append((kind, len(text), len(text) + len(value)))
        text += value + (
            rng.choice([" ", " ", " ", ", ", ". ", "\n", ".\n"]) if kind else " "
        )
    return {"text": text.rstrip(" "), "spans": spans}


def _fill_template(template: str, rng: random.Random) -> str:
    generators = {
        "#": lambda: rng.choice(string.digits),
        "%": lambda: str(rng.randrange(rng.choice([10, 100, 256, 256]))),
        "~": lambda: "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 9))),
        "^": lambda: rng.choice(string.hexdigits[:16]),
    }
    return re.sub("[#%~^]", lambda match: generators[match[0]](), template)
