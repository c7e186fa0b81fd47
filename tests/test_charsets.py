"""Texts that the test encodes itself come back from their bytes alone."""

from __future__ import annotations

from keelson.operators.charsets import CHARSETS, character_pairs, with_recognised_text

# Made-up sentences in a few languages, each long enough to tell its charset.
SENTENCES = [
    "Die Prüfung der Geräte dauert länger, weil größere Mengen übrig sind.",
    "Le théâtre a été fermé après la fête, où les élèves répétaient.",
    "El niño pidió más información sobre la estación y el camión.",
    "The meeting moved to Thursday because the room was taken.",
]


def test_each_charset_is_recognised(spark):
    taught = [(i, text.encode()) for i, text in enumerate(SENTENCES * 5)]
    counts = character_pairs(spark.createDataFrame(taught, "id long, body binary"))
    assert counts.sum() == 5 * sum(map(len, SENTENCES))
    new = ["Später hörte er schöne Grüße für die Mädchen.", "Très près de la forêt, un été déjà passé.", "Una canción del otoño según la tradición."]
    rows = [(f"{name} {i}", text.encode(codec)) for name, codec in CHARSETS.items() for i, text in enumerate(new)]
    found = with_recognised_text(spark.createDataFrame(rows, "id string, body binary"), counts=counts).collect()
    assert {r.id: (r.detected_charset, r.text) for r in found} == {
        f"{name} {i}": (name, text) for name in CHARSETS for i, text in enumerate(new)
    }
    assert all(r.margin > 1 for r in found)


def test_odd_bytes_have_a_defined_result(spark):
    # Damaged, empty, missing and very long bodies, made up for the test, beside a column with a clashing name.
    long = "größer ".encode() * 400_000
    rows = [(1, None, "x"), (2, b"", "x"), (3, b"plain", "x"), (4, "für größere Mühe ".encode() * 9 + b"\xff", "x"), (5, long, "x")]
    table = spark.createDataFrame(rows, "id long, body binary, text string")
    got = {r.id: r for r in with_recognised_text(table).collect()}
    assert (got[1].detected_charset, got[1].margin, got[1].text) == (None, None, None)
    assert (got[2].margin, got[2].text) == (0.0, "")
    assert (got[3].detected_charset, got[3].text) == ("UTF-8", "plain")
    assert got[4].text == "für größere Mühe " * 9 + "�"
    assert got[5].text == long.decode()
    assert with_recognised_text(table.limit(0)).count() == 0
