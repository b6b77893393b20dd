"""Helpers for building small synthetic test corpora."""

import random
import re

import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

TEXTS_SCHEMA = "doc_id bigint, text string"
LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"
SYLLABLES = "ba ce di fo gu ha je ki lo mu na pé qui ro sü ta ve wi xo zu".split()
COMMON_WORDS = "the of and to in a is that for it".split()
INSULTS = "blockhead dimwit nincompoop numbskull".split()


def make_arrow_table(rows, ddl_schema):
    schema = to_arrow_schema(StructType.fromDDL(ddl_schema))
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def frame(spark, rows, ddl_schema=TEXTS_SCHEMA, num_partitions=3):
    return spark.createDataFrame(make_arrow_table(rows, ddl_schema)).repartition(
        num_partitions
    )


def split_on_whitespace(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


class TextGenerator(random.Random):
    """Generates text from common and synthetic words, deterministically for a given seed."""

    def word(self):
        if self.random() < 0.3:
            return self.choice(COMMON_WORDS)
        return "".join(self.choices(SYLLABLES, k=self.randint(2, 5)))

    def words(self, count):
        return " ".join(self.word() for _ in range(count))

    def prose(self, num_lines):
        return "\n".join(
            self.words(self.randint(6, 25)).capitalize() + "." for _ in range(num_lines)
        )

    def edited(self, text, num_edits):
        """Apply up to `num_edits` random word substitutions, insertions or deletions."""
        words = split_on_whitespace(text)
        for _ in range(num_edits):
            pos = self.randrange(len(words) + 1)
            words[pos : pos + self.randint(0, 1)] = [self.word()] * self.randint(0, 1)
        return " ".join(words)

    def junk(self):
        words = split_on_whitespace(self.prose(self.randint(2, 10)))
        variants = [" | ".join(words), "!! ".join(words).upper(), "$$$ ".join(words)]
        return self.choice([*variants, " ".join(sorted(words[:3] * 30))])

    def labelled_texts(self, count):
        """Return (text, quality, toxic) examples, of which 20% are low quality and 10% toxic."""
        examples = []
        for i in range(count):
            text = self.junk() if i % 5 == 0 else self.prose(self.randint(1, 12))
            insults = self.sample(INSULTS, 2) if i % 10 == 1 else []
            examples.append(
                (" ".join([*insults, text]), int(i % 5 > 0), int(bool(insults)))
            )
        return examples
