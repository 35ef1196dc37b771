"""Page text, web archives and URL rules on small tables."""

import gzip
import hashlib

import numpy as np

from tests.llm import rows
import pytest

from windload.llm import  warc

PAGE_SCHEMA = "page_id long, url string, html string, host string, size int"


ARTICLE_IN = {
    '<div class="layout has-sidebar"><article><p>Kept</p></article></div>': ["Kept"],
    '<div class="no-footer"><main><p>Kept</p></main></div>': ["Kept"],
    '<form id="page"><div class="sidebar-layout related"><article><p>Kept</p></article><div class="comments"><article>No</article></div></div></form>': ["Kept"],
    '<article><p class="share-price">Up 3 %</p></article>': ["Up 3 %"],
    '<article><p>See <a class="related">this</a> too</p></article>': ["See this too"],
    "<article><p>If <math><mi>x</mi><mo>=</mo><mn>2</mn></math> then</p></article>": ["If x=2 then"],
    '<article><p>Kept</p><div class="site-footer">No</div><ul class="share links"><li>No</li></ul></article><div class="comments"><article>No</article></div>': ["Kept"],
}


def _pages(spark, pages):
    return spark.createDataFrame([(i, url, html, "theirs", 0) for i, (url, html) in enumerate(pages)], PAGE_SCHEMA)


ARTICLE = (
    '<!DOCTYPE html><html><head><title>T</title><style>p{a:b}</style><script>var t="</p><p>no";</script></head><body class="site-header-on">'
    '<header><h2>Site</h2></header><nav><ul><li>Home</li></ul></nav><!-- <p>no</p> --><div class="ad">Buy <div>now</div> here</div>'
    '<article><h1>A &amp; B</h1><p>One<br>two   <b>bo</b>ld &lt;x&gt; 1 < 2<p>Three</p><aside>Side</aside><form><p>Mail</p></form>'
    '<div class="reader-comments"><article><p>First!</p></article></div><p>Last</p></article><div id="cookieNotice">We use</div><footer>&copy; me</footer></body></html>'
)


def test_archives_round_trip(spark, scratch):
    big = "<p>" + "long text " * 50
    pages = [("http://a.org/1", big), ("http://a.org/2", big), (None, None), ("u\r\nX: y", "small"), ("v", "small"), ("w", "é\r\n\r\nWARC/1.1\r\n" * 20)]
    warc.write_archives(_pages(spark, pages), f"{scratch}/archives", archive_bytes=300)
    found = warc.read_archives(spark, f"{scratch}/archives").collect()
    got = {int(r.record_id): r for r in found}
    assert len(found) == len(pages) and len({r.archive for r in found}) > 1 and not any(r.gap for r in found)
    assert [got[k].record_type for k in range(6)] == ["response", "revisit", *["response"] * 4]
    assert got[1].refers_to == "0" and got[1].payload_digest == got[0].payload_digest and got[1].payload_bytes == len(big)
    assert [bytes(got[k].payload).decode() for k in (0, 2, 3, 5)] == [big, "", "small", pages[5][1]]


def test_salvage_after_damage():
    plain = [warc.record_bytes(str(k), "http://a.org", b"payload %d " % k * 20, __import__("hashlib").sha256(b"payload %d " % k * 20).hexdigest()) for k in range(5)]
    members = [gzip.compress(record, mtime=0) for record in plain]
    # Deliberately damaged: one flipped byte, junk between members, a cut-off end.
    broken = bytearray(members[1])
    broken[len(broken) // 2] ^= 255
    content = members[0] + bytes(broken) + b"junk" + members[2] + plain[3] + members[4][:-9]
    items = list(warc.salvage(content))
    assert [i.get("record_id") for i in items] == ["0", None, "2", "3", None]
    assert sum(i["length"] for i in items) == len(content) and all(i.get("gap") for i in (items[1], items[4]))
    assert items[1]["offset"] == len(members[0]) and items[1]["length"] == len(broken) + 4
    wrong = plain[0].replace(b"payload 0 payload", b"payload 0 paYload", 1)
    assert [i.get("record_id") for i in warc.salvage(wrong + plain[1])] == [None, "1"]


def test_salvage_of_records_that_share_a_member():
    payloads = [" ".join(rows.words(k, 9000)).encode() for k in range(6)]
    plain = [warc.record_bytes(str(k), "http://a.org", p, hashlib.sha256(p).hexdigest()) for k, p in enumerate(payloads)]
    whole = gzip.compress(b"".join(plain), mtime=0)
    assert [i["record_id"] for i in warc.salvage(whole + gzip.compress(plain[0] + plain[1]))] == [*"012345", "0", "1"]
    # Deliberately damaged: a wrong record and left-over bytes inside a member, then a member with a flipped byte.
    wrong = plain[1][:-9] + b"?" + plain[1][-8:]
    items = list(warc.salvage(gzip.compress(plain[0] + wrong + plain[2] + b"left over")))
    assert [i.get("record_id") for i in items] == ["0", None, "2", None]
    assert items[1]["gap"] == f"wrong block digest (inflated bytes {len(plain[0])} to {len(plain[0] + wrong)})" and "no version line" in items[3]["gap"]
    for broken in (whole[: len(whole) // 2], whole[: len(whole) // 2] + b"\xff" * 40 + whole[len(whole) // 2 + 40 :]):
        items = list(warc.salvage(broken + gzip.compress(plain[5])))
        found = [i.get("record_id") for i in items]
        assert found[:2] == ["0", "1"] and found[-2:] == [None, "5"] and items[-2]["gap"] and len(found) == len(set(found))
        assert items[-2]["offset"] == items[0]["offset"] + items[0]["length"]
