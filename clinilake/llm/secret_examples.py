"""Synthetic labelled findings to bootstrap the secret scanner until a team has enough real labels.

Each file's settings are sampled from names, values and templates, and every credential comes from a
seeded random generator. Each name and value kind appears in both secret and non-secret settings, so
the forest has to learn how they combine instead of memorizing a template.
"""

import json
import random
import string
import uuid
from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinilake.llm.corpus import broadcast_if_few_rows, stage
from clinilake.llm.secret_candidates import find_candidates
from clinilake.llm.secret_scan import DICTIONARY_WORDS
from clinilake.sources.files import HadoopPath
from clinilake.sources.scratch import new_staging_path

# Syntax templates for a setting. @@ is the placeholder for the value.
ASSIGNMENT_TEMPLATES = (
    "{name}=@@",
    "{name} = @@",
    "{name}: @@",
    "export {name}=@@",
    '{name}="@@"',
    '{name} = "@@"',
    "{name} = '@@'",
    "  {name}: '@@',",
    '"{name}": "@@",',
    "'{name}' => '@@',",
    'const {name} = "@@";',
    "run --{name}=@@ --verbose",
    "<{name}>@@</{name}>",
    "GET /{word}?page=2&{name}=@@&sort=up",
    'options.put("{name}", "@@");',
    "{name} @@",
)

# Base names for settings, keyed by the category of value they hold.
SETTING_NAMES = {
    "password": "password password password passwd pass pwd pw passphrase secret kennwort clave",
    "key": "token token secret api_key access_key secret_key private_key auth_token access_token "
    "client_secret signing_key encryption_key key auth credentials",
    "digest": "sha sha1 sha256 md5 hash checksum digest commit revision rev fingerprint etag "
    "integrity public_key ref",
    "identity": "id uuid guid request_id trace_id client_id build nonce serial image data address",
    "about": "password_file password_length password_field token_url token_type token_expiry "
    "secret_name key_path key_name key_size auth_method",
    "other": "name host user username url path type class title label version mode region date "
    "email color format message level href src lang port size database bucket model",
}
NAME_PREFIXES = (
    "db app admin user mail cloud cache service root master ftp web test prod".split()
)

_RANDOM_KINDS = "hex hex upper_hex base64 letters url_safe uuid"
_PLACEHOLDER_KINDS = (
    "placeholder placeholder reference reference masked word identifier"
)
_ORDINARY_KINDS = "word word prose identifier number location stamp label phrase"

# Each entry is (is_secret, name category, value kinds, sampling weight).
SETTING_SPECS = (
    (
        True,
        "password",
        f"generated generated short short chosen chosen words {_RANDOM_KINDS}",
        9,
    ),
    (
        True,
        "key",
        f"marked marked web_token cloud_key generated short {_RANDOM_KINDS}",
        9,
    ),
    (True, "other", "marked web_token cloud_key", 1),
    (True, "identity", "cloud_key", 0.3),
    (False, "password", f"{_PLACEHOLDER_KINDS} phrase", 5),
    (False, "key", f"{_PLACEHOLDER_KINDS} prose number", 6),
    (False, "digest", _RANDOM_KINDS, 6),
    (False, "identity", f"{_RANDOM_KINDS} short digits object_id object_id", 6),
    (False, "about", _ORDINARY_KINDS, 3),
    (False, "other", f"{_ORDINARY_KINDS} reference hex uuid short", 9),
)

# Templates without a setting name. Each entry is (is_secret, template, value kinds).
SNIPPET_TEMPLATES = (
    (True, "{scheme}://{word}:@@@{host}/{word}", "short short chosen letters hex"),
    (
        True,
        'url = "{scheme}://{word}:@@@{host}:{port}/{word}"',
        "short chosen marked url_safe",
    ),
    (False, "{scheme}://{word}:@@@{host}/{word}", "placeholder reference masked word"),
    (
        False,
        'url = "{scheme}://{word}:@@@{host}:{port}/{word}"',
        "placeholder masked word",
    ),
    (True, "-----BEGIN {private}-----\n@@\n-----END {private}-----", "block"),
    (
        True,
        '"{word}": "-----BEGIN {private}-----\\n@@\\n-----END {private}-----"',
        "escaped",
    ),
    (
        False,
        "-----BEGIN {private}-----\n@@\n-----END {private}-----",
        "masked phrase reference",
    ),
    (False, "-----BEGIN {public}-----\n@@\n-----END {public}-----", "block"),
    (
        False,
        '"{word}": "-----BEGIN {public}-----\\n@@\\n-----END {public}-----"',
        "escaped",
    ),
    (True, "Authorization: Bearer @@", "web_token marked letters hex url_safe"),
    (True, 'curl -H "Authorization: Basic @@" https://{host}', "base64 letters"),
    (False, "Authorization: Bearer @@", _PLACEHOLDER_KINDS),
    (True, "curl -u {word}:@@ https://{host}", "short chosen letters hex"),
    (True, "mysql -u {word} -p@@ {word}", "short chosen"),
    (True, "https://hooks.{host}/services/@@", "letters url_safe"),
    (True, "the password is @@ for now", "generated short chosen"),
    (False, "the password is @@ for now", "word prose"),
    (False, "the {word} is @@ for now", "short short digits hex label compound"),
    (True, 'ALTER USER {word} IDENTIFIED BY "@@"', "generated short chosen"),
    (False, "a secret @@, a token {word} and the key {word}", "word prose number"),
    (True, "@@", "marked marked web_token cloud_key"),
    (True, "{word} @@, {word}", "marked web_token cloud_key"),
    (
        False,
        "@@",
        "compound compound digits hex uuid object_id identifier label stamp location",
    ),
    (
        False,
        "{word} @@, {word}",
        "compound compound digits upper_hex identifier label blob",
    ),
    (False, "commit @@", "hex"),
    (False, '<img src="data:image/png;base64,@@">', "blob blob base64"),
    (False, "url(data:font/woff;base64,@@)", "blob base64"),
    (False, "ssh-rsa @@ {word}@{host}", "blob"),
    (False, '<script integrity="sha384-@@">', "base64 blob"),
    (False, "see https://{host}/{word}/@@", "hex uuid short label identifier letters"),
    (False, "write to @@@{host}", "label word prose"),
)

NEUTRAL_PATHS = (
    None,
    None,
    None,
    "src/app/client.py",
    "notes.txt",
    "scripts/run.sh",
    "lib/main.js",
)
SECRET_PATHS = (
    ".env",
    "deploy/prod/config.yaml",
    "home/.ssh/credentials",
    "ops/secrets.tfvars",
)
NON_SECRET_PATHS = (
    "docs/tutorial.md",
    "tests/fixtures/example.json",
    "package.lock",
    "README.md",
)

_ALPHANUMERIC = string.ascii_letters + string.digits
_CONSONANTS = [*"bcdfghjklmnprstvwz", "ch", "sch", "st", "th", "nd", "ng", "qu", "tr"]
_VOWELS = [*"aeeiou", "ei", "ou", "ea", "io"]
_STOP_WORDS = (
    "and are as at by for from in is it not now of on or that the to was with".split()
)

# Prefixes that well-known services use for their tokens and object IDs.
_TOKEN_PREFIXES = (
    "ghp_ github_pat_ glpat- sk- sk_live_ rk_live_ xoxb- npm_ hf_ pypi- AIza".split()
)
_ID_PREFIXES = "req_ cus_ evt_ msg_ txn_ acct_ user_ file- pk_live_".split()
_PLACEHOLDER_WORDS = (
    "your my the insert enter replace change example dummy sample fake".split(),
    "password token secret api_key key value me this".split(),
    ["", "", "here", "goes_here"],
)
_REFERENCE_TEMPLATES = "${%s} $%s $(%s) {{%s}} {%s} <%s> %%%s%% env.%s self.%s get_%s() config['%s']".split()


class _ValueGenerator(random.Random):
    """Random generator with one public method per value kind."""

    def _drawn(self, alphabet: str, *lengths: int) -> str:
        return "".join(self.choices(alphabet, k=self.choice(lengths)))

    def _several(
        self, generate: Callable[[], str], min_count: int, max_count: int
    ) -> list[str]:
        return [generate() for _ in range(self.randint(min_count, max_count))]

    def styled(self, *parts: str) -> str:
        """Join the parts using a random naming convention, such as snake_case or camelCase."""
        first, *rest = words = "_".join(filter(None, parts)).split("_")
        joined = [separator.join(words) for separator in ("_", "_", "-", ".", "")]
        camel_suffix = "".join(map(str.title, rest))
        return self.choice(
            [
                *joined,
                joined[0].upper(),
                first + camel_suffix,
                first.title() + camel_suffix,
            ]
        )

    def hex(self) -> str:
        return self._drawn("0123456789abcdef", 16, 24, 32, 32, 40, 40, 64)

    def upper_hex(self) -> str:
        return self.hex().upper()

    def uuid(self) -> str:
        return str(uuid.UUID(int=self.getrandbits(128), version=4))

    def letters(self) -> str:
        return self._drawn(_ALPHANUMERIC, *range(16, 65))

    def url_safe(self) -> str:
        return self._drawn(f"{_ALPHANUMERIC}_-", *range(20, 65))

    def base64(self) -> str:
        return self._drawn(
            f"{_ALPHANUMERIC}+/", 22, 27, 40, 43, 64, 86
        ) + "=" * self.randrange(3)

    def blob(self) -> str:
        return self._drawn(
            f"{_ALPHANUMERIC}+/", *range(60, 400)
        ) + "=" * self.randrange(3)

    def block(self) -> str:
        return "\n".join(
            self._several(lambda: self._drawn(f"{_ALPHANUMERIC}+/", 64), 1, 12)
        )

    def escaped(self) -> str:
        return self.block().replace("\n", "\\n")

    def marked(self) -> str:
        if self.random() < 0.25:
            return f"{self._drawn(string.ascii_lowercase, 3, 4)}_{self._drawn(_ALPHANUMERIC, 32, 48)}"
        account = self.choice(["", "", "", f"{self.digits()}-"])
        return (
            self.choice(_TOKEN_PREFIXES)
            + account
            + self.choice([self.letters, self.url_safe])()
        )

    def object_id(self) -> str:
        return self.choice(_ID_PREFIXES) + self._drawn(_ALPHANUMERIC, *range(14, 30))

    def web_token(self) -> str:
        return (
            f"eyJ{self.letters()}.eyJ{self.letters()}{self.letters()}.{self.url_safe()}"
        )

    def cloud_key(self) -> str:
        return "AKIA" + self._drawn(f"{string.ascii_uppercase}234567", 16)

    def short(self) -> str:
        return self._drawn(
            self.choice([_ALPHANUMERIC, _ALPHANUMERIC, _ALPHANUMERIC.lower()]),
            *range(6, 16),
        )

    def generated(self) -> str:
        return self._drawn(f"{_ALPHANUMERIC}!#$%&*+-?@^_~", *range(7, 33))

    def chosen(self) -> str:
        """Generate a password that looks human-chosen."""
        stem = self.choice([str.lower, str.title])(
            self.prose() + self.choice(["", self.prose()])
        )
        stem = self.choice(
            [stem, stem, stem.translate(str.maketrans("aeios", "43105"))]
        )
        return (
            stem + self._drawn(string.digits, 1, 2, 3, 4) + self._drawn("!#$*?", 0, 1)
        )

    def words(self) -> str:
        return self.choice("-_.").join(self._several(self.prose, 3, 5))

    def placeholder(self) -> str:
        return self.styled(*map(self.choice, _PLACEHOLDER_WORDS))

    def reference(self) -> str:
        suffix = self.choice(SETTING_NAMES[self.choice(["password", "key"])].split())
        return self.choice(_REFERENCE_TEMPLATES) % self.styled(
            self.choice([self.prose(), *NAME_PREFIXES]), suffix
        )

    def masked(self) -> str:
        prefix = self.choice(["", "", self.choice(_TOKEN_PREFIXES)])
        return prefix + self.choice("xX*0.#") * self.randint(3, 40)

    def word(self) -> str:
        return self.choice([str.lower, str.lower, str.title, str.upper])(
            self.choice(DICTIONARY_WORDS)
        )

    def prose(self) -> str:
        """Generate a pronounceable pseudo-word."""
        syllables = self._several(
            lambda: self.choice(_CONSONANTS) + self.choice(_VOWELS), 1, 3
        )
        return "".join(syllables) + self.choice(["", "", "n", "r", "s"])

    def filler(self) -> str:
        return self.choice(
            [self.prose(), self.prose(), self.word(), self.choice(_STOP_WORDS)]
        )

    def compound(self) -> str:
        apply_case = self.choice([str.lower, str.lower, str.title, str.upper])
        return apply_case(
            self.choice(["", "", "", "-"]).join(self._several(self.prose, 3, 5))
        )

    def identifier(self) -> str:
        return self.styled(*self._several(lambda: self.choice(DICTIONARY_WORDS), 2, 4))

    def phrase(self) -> str:
        return " ".join(
            [self.word(), self.prose(), *self._several(self.word, 1, 3)]
        ).capitalize()

    def number(self) -> str:
        return self._drawn(string.digits, 1, 2, 3, 4, 5)

    def digits(self) -> str:
        return self._drawn(string.digits, *range(10, 24))

    def stamp(self) -> str:
        """Generate a string formatted as a date, timestamp, version or IP address."""
        template = self.choice(
            "20##-##-##T##:##:##Z 20##-##-## #.##.# v#.#.#-rc# ##.#.#.##".split()
        )
        return "".join(
            self.choice(string.digits) if char == "#" else char for char in template
        )

    def label(self) -> str:
        parts = [self.choice([self.word, self.prose])(), self.prose(), self.number()]
        return self.choice(["-", "_", ".", ""]).join(parts)

    def location(self) -> str:
        path = "/".join(self._several(self.word, 2, 4)).lower()
        return (
            self.choice(["/", "./", ""])
            + path
            + self.choice(["", ".pem", ".txt", ".json"])
        )


def _generate_lines(
    rng: _ValueGenerator, notations: Sequence[str]
) -> Iterator[tuple[str, bool, str, str, str]]:
    """Yield ``(template, is_secret, before, value, after)`` tuples indefinitely."""
    while True:
        if rng.random() < 0.65:
            is_secret, category, kinds, _ = rng.choices(
                SETTING_SPECS, [spec[-1] for spec in SETTING_SPECS]
            )[0]
            prefix = rng.choice(["", "", rng.choice(NAME_PREFIXES), rng.prose()])
            suffix = rng.choices(
                ["", rng.choice(NAME_PREFIXES), rng.prose()], [8, 1, 1]
            )[0]
            name = rng.styled(
                prefix, rng.choice(SETTING_NAMES[category].split()), suffix
            )
            template = rng.choice(notations)
        else:
            (is_secret, template, kinds), name = rng.choice(SNIPPET_TEMPLATES), ""
        before, _, after = template.format(
            name=name,
            word=rng.choice([rng.filler(), rng.choice(NAME_PREFIXES)]),
            host=f"{rng.prose()}.{rng.choice(['example', 'invalid', 'test'])}",
            port=rng.randrange(1 << 16),
            scheme=rng.choice(["https", rng.prose(), rng.prose()]),
            private=rng.choice(["", "RSA ", "EC ", "OPENSSH "]) + "PRIVATE KEY",
            public=rng.choice(
                ["CERTIFICATE", "PUBLIC KEY", "RSA PUBLIC KEY", "PGP SIGNATURE"]
            ),
        ).partition("@@")
        yield template, is_secret, before, getattr(
            rng, rng.choice(kinds.split())
        )(), after


def _files(count: int, notations: Sequence[str], seed: int) -> Iterator[dict]:
    """Yield synthetic files, each with one target line and filler or another line on each side."""
    rng = _ValueGenerator(seed)
    lines = _generate_lines(rng, notations)

    def sample_context() -> tuple:
        filler_line = "", False, rng.filler(), " ", rng.filler()
        return next(lines) if rng.random() < 0.2 else filler_line

    for doc_id in range(count):
        parts = (sample_context(), next(lines), sample_context())
        separator = rng.choice(["\n", " ", ", "])
        text, secret_spans = "", []
        for _, is_secret, before, value, after in parts:
            start = len(text + before)
            text = f"{text}{before}{value}{after}{separator}"
            if is_secret:
                secret_spans.append([start, start + len(value)])
        typical_paths, atypical_paths = (SECRET_PATHS, NON_SECRET_PATHS)[
            :: 1 if secret_spans else -1
        ]
        path = rng.choice(
            rng.choices([NEUTRAL_PATHS, typical_paths, atypical_paths], [7, 2, 1])[0]
        )
        yield dict(
            doc_id=doc_id, form=parts[1][0], path=path, text=text, secrets=secret_spans
        )


def starter_findings(
    spark: SparkSession,
    num_files: int = 10_000,
    notations: Sequence[str] = ASSIGNMENT_TEMPLATES,
    seed: int = 0,
) -> DataFrame:
    """Return the candidates in ``num_files`` synthetic files, with ``is_secret`` and ``form``.

    ``form`` is the template of each file's target line. Pass the result to ``fit_secret_forest``,
    on its own or unioned with hand-labelled findings. Extend ``notations`` if your files use other
    assignment syntaxes.
    """
    path = f"{new_staging_path(spark)}/files.json"
    HadoopPath(spark, path).create_text(
        "\n".join(map(json.dumps, _files(num_files, notations, seed)))
    )
    schema = (
        "doc_id long, form string, path string, text string, secrets array<array<long>>"
    )
    synthetic_docs = spark.read.json(path, schema)
    ground_truth = broadcast_if_few_rows(
        synthetic_docs.select("doc_id", "form", "secrets")
    )
    candidates = find_candidates(synthetic_docs, "path").join(ground_truth, "doc_id")
    overlaps_secret = F.exists(
        "secrets", lambda span: (F.col("start") < span[1]) & (F.col("end") > span[0])
    )
    return stage(candidates.withColumn("is_secret", overlaps_secret).drop("secrets"))
