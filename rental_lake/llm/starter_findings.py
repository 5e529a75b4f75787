"""Synthetic labelled findings to bootstrap a secret filter until a team has labelled its own.

Findings mimic the formats of real credentials and common false positives, each in its typical
context. All values are randomly generated; none is a working credential.
"""

import random
import string
from collections.abc import Set
from uuid import UUID

from pyspark.sql import DataFrame, SparkSession

from rental_lake.llm.secret_features import (
    PUBLIC_WORDS,
    PLACEHOLDER_WORDS,
    SECRET_WORDS,
    TOKEN_PREFIXES,
)
from rental_lake.sources.dataset import create_dataframe

FINDINGS_SCHEMA = (
    "value string, before string, after string, path string, is_secret boolean"
)

_HEX = "0123456789abcdef"
_BASE62 = string.ascii_letters + string.digits
_BASE64 = _BASE62 + "+/"
_PASSWORD_NAMES = {"password", "passphrase", "passwd", "pwd", "secret"}
_CONFIG_PATHS = (
    ".env",
    "config/production.yaml",
    "deploy/secrets.ini",
    "app/settings.py",
)
_SAMPLE_PATHS = (
    "README.md",
    "docs/setup.md",
    "examples/client.js",
    "tests/fixtures/login.json",
)
_GENERATED_PATHS = (
    "package-lock.json",
    "go.sum",
    "dist/app.min.js",
    "build/manifest.json",
)

# (value, text immediately before it, text immediately after it, typical file paths)
_Finding = tuple[str, str, str, tuple[str, ...]]


def generate_synthetic_findings(
    spark: SparkSession, dictionary: Set[str], num_rows: int = 6000, seed: int = 0
) -> DataFrame:
    """Generate ``num_rows`` findings for ``train_secret_filter``, half of them secrets."""
    generator = _FindingGenerator(dictionary, seed)
    return create_dataframe(
        spark, [generator.finding(i % 2 == 0) for i in range(num_rows)], FINDINGS_SCHEMA
    )


class _FindingGenerator:
    def __init__(self, dictionary: Set[str], seed: int):
        self._random = random.Random(seed)
        self._plain_words = sorted(
            dictionary - SECRET_WORDS - PUBLIC_WORDS - PLACEHOLDER_WORDS
        )

    def finding(self, is_secret: bool) -> dict:
        secrets = [self._issued_token, self._key_file, self._passphrase, self._login]
        secrets += [self._key, self._password] * 2
        non_secrets = [
            self._checksum,
            self._public_id,
            self._sentence,
            self._address,
            self._argument,
        ]
        non_secrets += [self._readable, self._placeholder] * 2
        value, prefix, suffix, paths = self._one_of(
            *(secrets if is_secret else non_secrets)
        )()
        # In a config file, the surrounding lines may be unrelated to the finding.
        words, (setting, _) = self._phrase(4, " "), self._statement(
            SECRET_WORDS | PUBLIC_WORDS
        )
        before = self._one_of("", f"{words} ", f"{words}.\n", f"{setting}1\n") + prefix
        after = suffix + self._one_of("", f" {words}", f"\n{words}", f"\n{setting}")
        path = self._one_of("", self._phrase(2, "/"), self._one_of(*paths))
        return dict(
            value=value, before=before, after=after, path=path, is_secret=is_secret
        )

    def _key(self) -> _Finding:
        return self._random_text(), *self._statement(SECRET_WORDS), _CONFIG_PATHS

    def _issued_token(self) -> _Finding:
        prefix = self._one_of(*TOKEN_PREFIXES, "eyJ", "")
        if prefix == "AKIA":
            body = self._characters(string.ascii_uppercase + string.digits, 16, 16)
        else:
            num_segments = 3 if prefix == "eyJ" else 1
            body = ".".join(
                self._characters(_BASE62, 24, 50) for _ in range(num_segments)
            )
        context = self._one_of(("", ""), ("Bearer ", ""), self._statement(SECRET_WORDS))
        return prefix + body, *context, _CONFIG_PATHS + _SAMPLE_PATHS

    def _password(self) -> _Finding:
        assignment = self._statement(_PASSWORD_NAMES)
        return (
            self._chosen_text(),
            *self._one_of(self._in_url(), assignment, assignment),
            _CONFIG_PATHS,
        )

    def _passphrase(self) -> _Finding:
        words = self._phrase(self._random.randint(2, 4), " ")
        mixed_phrases = (
            f"{self._chosen_text()} {words}",
            f"{words} {self._chosen_text()}",
        )
        value = self._one_of(*mixed_phrases, f"{words} {self._phrase(1, '')}")
        return value, *self._statement(_PASSWORD_NAMES), _CONFIG_PATHS

    def _login(self) -> _Finding:
        return (
            self._chosen_text(),
            self._login_command(),
            "",
            _CONFIG_PATHS + _SAMPLE_PATHS,
        )

    def _sentence(self) -> _Finding:
        """Generate prose assigned to a non-secret setting whose name may mention a password."""
        words = self._phrase(self._random.randint(2, 12), " ")
        value = self._one_of(
            words, f"{words.capitalize()}.", f"{words.title()} 2", f"{words}, v1"
        )
        name = self._one_of(
            "", f"{self._one_of(*sorted(SECRET_WORDS))}_"
        ) + self._phrase(1, "")
        return (
            value,
            *self._statement(self._one_of(PUBLIC_WORDS, {name})),
            _CONFIG_PATHS,
        )

    def _address(self) -> _Finding:
        """Generate a URL or option string. Any embedded secret counts as a separate finding."""
        userinfo = self._one_of("", f"{self._phrase(1, '')}:{self._chosen_text()}@")
        param = f"{self._phrase(2, '_')}={self._one_of(self._random_text(), self._phrase(1, ''))}"
        scheme = self._one_of("https", "postgres")
        url = f"{scheme}://{userinfo}{self._phrase(3, '.')}/{self._phrase(1, '')}"
        value = self._one_of(url, url, f"{url}?{param}", f"-D{param}")
        names = self._one_of(PUBLIC_WORDS, SECRET_WORDS, {self._phrase(1, "")})
        return value, *self._statement(names), _CONFIG_PATHS

    def _argument(self) -> _Finding:
        ports = ":".join(self._characters(string.digits, 2, 4) for _ in range(2))
        value = self._one_of(
            ports, self._phrase(3, "/"), self._phrase(2, "-"), self._phrase(1, "")
        )
        return (
            value,
            f"{self._phrase(2, ' ')} -p{self._one_of('', ' ')}",
            "",
            _SAMPLE_PATHS,
        )

    def _key_file(self) -> _Finding:
        label = self._one_of("", "RSA ", "EC ", "OPENSSH ") + "PRIVATE KEY"
        lines = [
            self._characters(_BASE64, 64, 64) for _ in range(self._random.randint(1, 6))
        ]
        value = "\n".join(
            [f"-----BEGIN {label}-----", *lines, f"-----END {label}-----"]
        )
        return value, "", "", _CONFIG_PATHS + _SAMPLE_PATHS

    def _checksum(self) -> _Finding:
        length = self._one_of(32, 40, 64)
        value = self._characters(self._one_of(_HEX, _HEX.upper()), length, length)
        return (
            value,
            *self._one_of(("", ""), self._statement(PUBLIC_WORDS)),
            _GENERATED_PATHS,
        )

    def _public_id(self) -> _Finding:
        if self._one_of(True, False):
            return self._random_text(), *self._statement(PUBLIC_WORDS), _GENERATED_PATHS
        groups = (
            self._characters(string.digits, 2, 8) for _ in range(self._one_of(3, 4))
        )
        numeric_id = self._one_of("", ".", "-", ":").join(groups)
        value = self._one_of(
            numeric_id, str(UUID(int=self._random.getrandbits(128), version=4))
        )
        return (
            value,
            *self._one_of(("", ""), self._statement(PUBLIC_WORDS)),
            _GENERATED_PATHS,
        )

    def _placeholder(self) -> _Finding:
        name = f"{self._phrase(1, '')}_{self._one_of(*sorted(SECRET_WORDS))}"
        placeholder = self._one_of(*sorted(PLACEHOLDER_WORDS))
        value = self._one_of(
            self._one_of(str.lower, str.upper)(f"{placeholder}_{name}"),
            self._one_of("<{}>", "${{{}}}", "{{{{{}}}}}", "settings.{}", "{}").format(
                name
            ),
            self._one_of("process.env.{}", "${}", "os.environ[{}]").format(
                name.upper()
            ),
            self._one_of("", *TOKEN_PREFIXES)
            + self._characters(self._one_of(*"xX0*"), 8, 40),
            self._one_of(string.digits * 4, _HEX * 3)[: self._random.randint(8, 40)],
            self._one_of(*TOKEN_PREFIXES)
            + self._characters(_BASE62, 4, 10).upper()
            + placeholder.upper(),
        )
        assignments = [self._statement(SECRET_WORDS)] * 4
        context = self._one_of(
            *assignments, self._in_url(), (self._login_command(), "")
        )
        return value, *context, _SAMPLE_PATHS + _CONFIG_PATHS

    def _readable(self) -> _Finding:
        """Generate a long identifier, path or word from dictionary words or their fragments."""
        syllables = (self._phrase(1, "")[:3] for _ in range(self._random.randint(3, 9)))
        words = self._phrase(self._random.randint(1, 5), self._one_of(*" _-./"))
        apply_case = self._one_of(str.lower, str.upper, str.title)
        text = apply_case(self._one_of("".join(syllables), words))
        value = text.replace(" ", "") + self._one_of(
            "", "", self._characters(string.digits, 1, 4)
        )
        assignment = self._statement(self._one_of(PUBLIC_WORDS, {self._phrase(1, "")}))
        return value, *self._one_of(("", ""), assignment), _SAMPLE_PATHS + _CONFIG_PATHS

    def _statement(self, names: Set[str]) -> tuple[str, str]:
        """Return the text before and after a value assigned to one of ``names``."""
        name = self._one_of("", f"{self._phrase(1, '')}_") + self._one_of(
            *sorted(names)
        )
        name, quote = self._one_of(name, name, name.upper()), self._one_of('"', "'", "")
        assignments = [
            (f"{name}{separator}{quote}", quote) for separator in (" = ", "=", ": ")
        ]
        query_param = f"https://{self._phrase(2, '.')}/?{name}=", self._one_of(
            "", "&page=2"
        )
        xml_element = (f"<{name}>", f"</{name}>")
        cli_option = (f"--{name} ", "")
        return self._one_of(*assignments * 2, xml_element, cli_option, query_param)

    def _in_url(self) -> tuple[str, str]:
        prefix = self._one_of("", self._statement(PUBLIC_WORDS)[0])
        scheme = self._one_of("postgres", "https")
        user = self._one_of("", self._phrase(1, ""))
        host = f"{self._phrase(1, '')}.{self._one_of('example', 'net')}"
        return f"{prefix}{scheme}://{user}:", f"@{host}"

    def _login_command(self) -> str:
        user = self._phrase(1, "")
        return self._one_of(
            "mysql -p", f"mysql -u {user} -p", "sshpass -p ", f"curl -u {user}:"
        )

    def _chosen_text(self) -> str:
        word = self._one_of(str.lower, str.title)(self._phrase(self._one_of(1, 2), ""))
        word_password = (
            word
            + self._characters(string.digits, 1, 4)
            + self._one_of("", "!", "#", "$")
        )
        random_passwords = (
            self._characters(_BASE62 + symbols, 8, 24) for symbols in ("", "!#$%*")
        )
        return self._one_of(word_password, *random_passwords)

    def _random_text(self) -> str:
        return self._characters(
            self._one_of(_HEX, _HEX.upper(), _BASE62, _BASE64), 16, 64
        )

    def _phrase(self, num_words: int, separator: str) -> str:
        return separator.join(self._random.choices(self._plain_words, k=num_words))

    def _characters(self, alphabet: str, min_len: int, max_len: int) -> str:
        return "".join(
            self._random.choices(alphabet, k=self._random.randint(min_len, max_len))
        )

    def _one_of(self, *choices):
        return self._random.choice(choices)
