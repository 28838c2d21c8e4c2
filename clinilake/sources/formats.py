"""File formats and the read and write options needed for a lossless round trip."""

import uuid
from dataclasses import dataclass, field


@dataclass(frozen=True)
class FileFormat:
    write_options: dict[str, str] = field(default_factory=dict)
    read_options: dict[str, str] = field(default_factory=dict)


_CSV_DIALECT = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Null is written as an empty field and the empty string as "". By default Spark reads both as
# null; setting nullValue to a sentinel that never occurs in the data keeps them distinct.
_UNMATCHABLE_SENTINEL = uuid.uuid4().hex

FORMATS = {
    "parquet": FileFormat(),
    "orc": FileFormat(),
    "json": FileFormat({"ignoreNullFields": "false"}, {"mode": "FAILFAST"}),
    "csv": FileFormat(
        _CSV_DIALECT,
        {
            **_CSV_DIALECT,
            "multiLine": "true",
            "mode": "FAILFAST",
            "nullValue": _UNMATCHABLE_SENTINEL,
        },
    ),
}
