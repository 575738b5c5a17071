"""Test secret scanning through nested encodings. All credentials in this module are fake."""

import base64
import bz2
import gzip
import lzma
import random
import re
import zlib
from itertools import product
from urllib.parse import quote

import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st

from playtally.llm.decoding import Layer
from playtally.llm.secret_scan import MASK, find_secrets, redact, redact_secrets, scan
from tests.llm.samples import make_df, edge_case_rows, generate_text

# Fake test credentials.
SECRET = "password=madeUp-123"
ACCESS_KEY = "AKIA" + "MADEUP00" * 2

COMPRESSORS = [
    gzip.compress,
    zlib.compress,
    bz2.compress,
    lzma.compress,
    zstandard.compress,
]


def make_compressing_encoder(compress):
    return lambda text: base64.b64encode(compress(text.encode())).decode()


ENCODERS = {
    "url": lambda text: "".join(f"%{ord(char):02X}" for char in text),
    "unicode": lambda text: "".join(f"\\u{ord(char):04x}" for char in text),
    "entities": lambda text: "".join(f"&#{ord(char)};" for char in text),
    "base64": make_compressing_encoder(bytes),
    "url-safe": lambda text: base64.urlsafe_b64encode(text.encode())
    .decode()
    .rstrip("="),
    "wrapped": lambda text: base64.encodebytes(b"?> " * 18 + text.encode())
    .decode()
    .strip(),
    "gzip": make_compressing_encoder(gzip.compress),
    "zlib": make_compressing_encoder(zlib.compress),
    "bzip2": make_compressing_encoder(bz2.compress),
    "xz": make_compressing_encoder(lambda data: lzma.compress(data, preset=0)),
    "zstandard": make_compressing_encoder(zstandard.compress),
}


@pytest.mark.parametrize("outermost", ENCODERS)
def test_decodes_three_nested_layers_and_maps_spans_to_source(outermost):
    for inner, middle in product(ENCODERS, repeat=2):
        encoded = ENCODERS[outermost](ENCODERS[middle](ENCODERS[inner](SECRET)))
        text = f"é\U0001f600 {encoded} after"
        findings = [finding for finding in scan(text) if finding.kind == "assign"]
        assert len(findings) == 1 and findings[0].encodings, (inner, middle)
        assert 3 <= findings[0].start < findings[0].end == 3 + len(encoded)
        assert not scan(redact(text))


def test_spans_cover_only_the_secret_value():
    text = f"see /x?q=a%20b&{quote(SECRET)}&y=1"
    assert [text[f.start : f.end] for f in scan(text)] == ["madeUp-123"]
    assert redact(text) == f"see /x?q=a%20b&password%3D{MASK}&y=1"
    prefixed = (
        "path/" + base64.b64encode(f"12345 {ACCESS_KEY} and more".encode()).decode()
    )
    assert [f[:3] for f in scan(prefixed)] == [("access", 5 + 8, 5 + 35)]


@pytest.mark.parametrize(
    "before, value, after, encodings",
    [
        ("a+b&password++%3D+", "made%2BUp+123", "&c=1", ("url",)),
        ("password=&quot;", "madeUp-123", "&quot;", ("unicode",)),
        ("password=&amp;quot;", "madeUp-123", "&amp;quot;", ("unicode", "unicode")),
        ("ｔｏｋｅｎ：\u3000", "madeUp－１２３", "。", ("lookalike",)),
        ("pass\u200bword = ", "made\u00adUp-123", " end", ("lookalike",)),
    ],
)
def test_decodes_form_encoding_named_entities_and_lookalikes(
    before, value, after, encodings
):
    text = f"first line\n{before}{value}{after}"
    assert [(text[f.start : f.end], f.encodings) for f in scan(text)] == [
        (value, encodings)
    ]


@pytest.mark.parametrize("codec", ["utf-16", "utf-16-le", "utf-16-be"])
def test_decodes_base64_encoded_utf_16(codec):
    text = (
        "run "
        + base64.b64encode(f"log in with {SECRET} and wait".encode(codec)).decode()
    )
    assert [(f.kind, f.encodings) for f in scan(text)] == [
        ("assign", ("base64", "utf-16"))
    ]
    assert len(text) - len(redact(text, "")) in (26, 27) and not scan(redact(text))


@pytest.mark.parametrize("compress", COMPRESSORS)
def test_detects_secret_split_across_concatenated_streams(compress):
    streams = b"".join(
        compress(part.encode()) for part in ("hello ", SECRET[:11], SECRET[11:])
    )
    assert [f.kind for f in scan(base64.b64encode(streams).decode())] == ["assign"]


@pytest.mark.parametrize("compress, trailer", [(gzip.compress, 8), (zlib.compress, 4)])
def test_detects_secret_despite_invalid_checksum(compress, trailer):
    for prefix in ("a ", "ab ", "abc ", "abcd "):
        # The checksum is corrupted on purpose.
        corrupted = compress(f"{prefix}{ACCESS_KEY}".encode())[:-trailer] + bytes(
            trailer
        )
        assert [f.kind for f in scan(base64.b64encode(corrupted).decode())] == [
            "access"
        ]


@pytest.mark.parametrize("compress", COMPRESSORS)
def test_decompression_stops_one_byte_past_the_limit(compress):
    layers = Layer(compress(b" " * 2_000_000).decode("latin-1")).unwrap(1000)
    assert [
        len(layer.text) for layer in layers if layer.encodings == ("compressed",)
    ] == [1001]


@pytest.mark.parametrize("compress", COMPRESSORS)
@pytest.mark.parametrize(
    "path", ["d/", "dl/", "get/", "file/", "a/long/path/to-the_file/"]
)
def test_decompresses_stream_at_any_offset_in_base64_run(compress, path):
    url = f"https://host.test/{path}"
    payload = make_compressing_encoder(compress)(f"{SECRET} " * 9)
    assert redact(f"{url}{payload} after") == f"{url}{MASK} after"


def test_detects_streams_after_unrelated_bytes_and_invalid_headers():
    # The first header is corrupted on purpose.
    parts = [b"\x1f\x8b\x08\x08", gzip.compress(SECRET.encode(), mtime=0), b"gap"]
    data = b"".join([*parts, zlib.compress(ACCESS_KEY.encode(), 5)])
    assert [f.kind for f in scan(base64.b64encode(data).decode())] == [
        "assign",
        "access",
    ]


def test_reads_corrupted_stream_after_unrelated_bytes():
    # The checksum is corrupted on purpose.
    corrupted = b"lead" + zlib.compress(SECRET.encode())[:-4] + bytes(4)
    assert [f.kind for f in scan(base64.b64encode(corrupted).decode())] == ["assign"]


def test_ignores_coincidental_compression_headers():
    assert not scan(base64.b64encode(random.Random(2).randbytes(600_000)).decode())
    assert not list(Layer("so x^2 + y^2 = 1 and x^3 = 8; " * 100).unwrap(1000))


def test_marks_remainder_opaque_after_too_many_invalid_headers():
    # Corrupted on purpose: each gzip header starts an unterminated file name field.
    text = "\x1f\x8b\x08\x08" * 1000
    *_, last_layer = Layer(text).unwrap(10_000)
    assert last_layer.opaque and last_layer.locate(0, len(last_layer.text)) == (
        12,
        len(text),
    )


@pytest.mark.parametrize("wrapper", ["base64", "gzip"])
@pytest.mark.parametrize("gap", ["\n", "\r\n", "\n    ", " \r\n\t"])
def test_joins_wrapped_lines_of_any_width_and_indentation(wrapper, gap):
    encoded = ENCODERS[wrapper](f"{generate_text(1, 7)} {SECRET}")
    for width in (1, 4, 10, 15, 16, 32, 59, 64, 76):
        text = "data: " + gap.join(
            encoded[i : i + width] for i in range(0, len(encoded), width)
        )
        assert [(f.kind, f.end) for f in scan(text)] == [("assign", len(text))], width
        assert not scan(redact(text))


def test_decodes_independent_base64_lines_separately():
    lines = [
        ENCODERS["base64"](value)
        for value in ("password=madeUp-12", "token: madeUp-3456")
    ]
    assert scan("\n".join(lines))[-1].end == len("\n".join(lines))


def test_nesting_depth_is_unlimited():
    findings = scan("token%" + "25" * 1500 + "3DmadeUp1")
    assert {f.kind: f.encodings for f in findings} == {
        "assign": ("url",) * 1501,
        "hex": (),
    }


def test_scan_terminates_when_layer_decodes_to_itself(monkeypatch):
    monkeypatch.setattr(
        Layer,
        "unwrap",
        lambda layer, _: [layer.inside(layer.text, "loop", lambda a, b: (a, b))],
    )
    assert [f.encodings for f in scan(SECRET)] == [()]


def test_reports_decompression_bomb_and_continues_scanning():
    bomb = make_compressing_encoder(gzip.compress)(" " * 50_000_000)
    findings = scan(f"{bomb} {ENCODERS['gzip'](SECRET)}")
    assert [f[:2] for f in findings] == [("opaque", 0), ("assign", len(bomb) + 1)]


def test_benign_and_malformed_encodings_yield_no_findings():
    # The last three are corrupted on purpose.
    texts = [encode(generate_text(1, 40)) for encode in ENCODERS.values()]
    texts += [
        "H4sIAAAAAAAAA" + "z" * 30,
        "100%%%fe \\ud800 &#999999;",
        "KLUv/" + "Q" * 30,
    ]
    assert [scan(text) for text in texts] == [[]] * len(texts)


FRAGMENTS = [
    "Token",
    "api_key",
    "APIKEY",
    "ſecret",
    "toKen",
    "=",
    ": ",
    '"',
    " ",
    "abc",
    "\n",
]


@settings(deadline=None, database=None, max_examples=400)
@given(
    st.lists(st.sampled_from([*FRAGMENTS, "AKIA", "01234567", "é"]), max_size=25).map(
        "".join
    )
)
def test_plaintext_findings_equal_regex_matches_meeting_min_length(text):
    keywords = "password|passwd|secret|token|api_?key"
    assign_re = rf"""(?ai)({keywords})["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    expected = [
        ("assign", *m.span(2)) for m in re.finditer(assign_re, text) if len(m[2]) >= 6
    ]
    for kind, pattern, min_len in [
        ("access", "AKIA[A-Z0-9]+", 20),
        ("hex", "[0-9a-f]+", 24),
    ]:
        expected += [
            (kind, *m.span())
            for m in re.finditer(pattern, text)
            if len(m[0]) >= min_len
        ]
    actual = [f[:3] for f in scan(text) if not f.encodings]
    assert actual == sorted(expected, key=lambda f: f[1])


def test_scans_every_row_in_full_and_redacts_only_secrets(spark):
    long_text = generate_text(3, 200_000)
    secret_rows = [
        (1, f'{long_text} token = "{"ab12" * 8}" end'),
        (2, ACCESS_KEY),
        (2, ACCESS_KEY),
    ]
    documents = make_df(spark, edge_case_rows() + secret_rows)
    actual = find_secrets(documents).collect()
    assert len(actual) == len(edge_case_rows()) + 3
    assert sorted([f.kind for f in row.findings] for row in actual if row.findings) == [
        ["access"],
        ["access"],
        ["assign", "hex"],
    ]
    redacted = redact_secrets(documents)
    expected = edge_case_rows() + [
        (1, f'{long_text} token = "{MASK}" end'),
        (2, MASK),
        (2, MASK),
    ]
    assert redacted.columns == documents.columns
    assert sorted(repr(row[:2]) for row in redacted.collect()) == sorted(
        map(repr, expected)
    )


def test_empty_input_returns_no_rows(spark):
    assert find_secrets(make_df(spark, [])).collect() == []
    assert redact_secrets(make_df(spark, [])).collect() == []
