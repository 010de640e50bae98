"""Archives and URL verdicts against plain versions; damaged archives are made up here."""

import base64
import gzip
import hashlib
import re

import pytest

from velocast.llm.url_filter import RULES, filter_urls
from velocast.llm.web_archives import read_archives, salvage, write_archives

PAGES = [(1, "http://a.com/x y", "<p>é</p>"), (2, None, None), (3, "", ""), (4, "http://b.org/", "<p>é</p>"), (5, "x", "WARC/1.0\r\n\r\n" * 3), (6, "x", "z" * 300_000), (6, "x", "z" * 300_000), (9, "y", "<p>é</p>")]


@pytest.mark.parametrize("smallest", [0, 5])
def test_pages_come_back(spark, tmp_path, smallest):
    pages = spark.createDataFrame([(*p, "x") for p in PAGES], "page_id long, url string, html string, digest string")
    write_archives(pages, str(tmp_path / "warc"), smallest)
    got = read_archives(spark, str(tmp_path / "warc")).collect()
    first, want = {}, []
    for i, _, html in PAGES:
        payload = (html or "").encode()
        source = first.setdefault(payload, i) if len(payload) >= smallest else i
        want.append((f"<urn:page:{i}>", len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode(), "response" if source == i else "revisit", None if source == i else f"<urn:page:{source}>"))
    assert sorted((r.record_id, r.payload_bytes, r.payload_digest, r.record_type, str(r.refers_to)) for r in got) == sorted((*w[:4], str(w[4])) for w in want)
    assert {r.record_id: bytes(r.payload) for r in got if r.record_type == "response"}["<urn:page:5>"].decode() == PAGES[4][2]


def record(i, body):
    digest = base64.b32encode(hashlib.sha1(body).digest())
    head = b"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <%d>\r\nWARC-Payload-Digest: sha1:%s\r\nContent-Length: %d\r\n\r\n"
    return head % (i, digest, len(body)) + body + b"\r\n\r\n"


def outcome(data):
    found = list(salvage(data))
    return [int(f.headers["warc-record-id"][1:-1]) for f in found if not f.reason], [(f.offset, f.length) for f in found if f.reason]


def test_records_after_damage_are_recovered():
    parts = [record(i, b"text %d " % i * 20) for i in range(5)]
    starts = [sum(map(len, parts[:i])) for i in range(6)]
    whole = b"".join(parts)
    assert outcome(whole) == ([0, 1, 2, 3, 4], [])
    changed = bytearray(whole)
    changed[starts[2] + len(parts[2]) - 20] ^= 1
    assert outcome(bytes(changed)) == ([0, 1, 3, 4], [(starts[2], len(parts[2]))])
    cut = b"".join([*parts[:2], parts[2][:-40], *parts[3:]])
    assert outcome(cut) == ([0, 1, 3, 4], [(starts[2], len(parts[2]) - 40)])
    assert outcome(b"junk" + whole + b"tail") == ([0, 1, 2, 3, 4], [(0, 4), (len(whole) + 4, 4)])
    members = [gzip.compress(p) for p in parts]
    assert outcome(b"".join(members)) == ([0, 1, 2, 3, 4], [])
    broken = members[2][:30] + b"\xff\xff" + members[2][32:]
    assert outcome(b"".join([*members[:2], broken, *members[3:]]))[0] == [0, 1, 3, 4]
    assert outcome(b"") == ([], []) and outcome(b"\x1f\x8b\x08")[0] == []


def plain_verdict(url):
    if url is None or "://" not in url:
        return "", "", None, None
    rest = url.split("://", 1)[1]
    host = re.match(r"[^/?#]*", rest)[0]
    path = re.match(r"[^?#]*", rest[len(host) :])[0]
    host, best = re.sub("[A-Z]", lambda m: m[0].lower(), host), (None, None)
    for verdict, rule in RULES:
        own, _, start = rule.partition("/")
        if (host == own or host.endswith("." + own)) and path.startswith("/" + start) and len(rule) > len(best[1] or ""):
            best = verdict, rule
    return host, path, best[1], best[0]


def test_rules_and_model(spark):
    urls = [None, "", "no scheme", "http://", "HTTP://WWW.Example.COM/en/1?x#y", "http://example.com/en/", "http://a.example.com/en/x", "http://com", "http://com/", "https://xcom/", "http://é.net/es/\n", "http://u?a://b/c", "x" * 5000 + "://q.net/fr/1"]
    urls += [f"http://good{i}.com/news/{i}" for i in range(60)] + [f"http://pills{i}.net/es/{i}" for i in range(60)]
    urls += [f"http://good{i}.org/news/{i}" for i in range(20)] + [f"http://pills{i}.org/es/{i}" for i in range(20)]
    rows = [(i, u, "x", "y") for i, u in enumerate(urls)]
    got = {r.page_id: r for r in filter_urls(spark.createDataFrame(rows + rows[:3], "page_id long, url string, gram string, verdict string"), RULES).collect()}
    assert len(got) == len(urls)
    for i, url in enumerate(urls):
        host, path, rule, verdict = plain_verdict(url)
        assert (got[i].host, got[i].path, got[i].rule) == (host, path, rule) and verdict in (None, got[i].verdict)
    assert [got[i].verdict for i in range(len(urls) - 40, len(urls))] == ["allow"] * 20 + ["block"] * 20
    assert filter_urls(spark.createDataFrame(rows, "page_id long, url string, gram string, verdict string").limit(0), RULES).count() == 0


def test_models_judge_whole_urls(spark):
    # made-up URLs: only the part after ? or the whole text without :// tells them apart
    rows = [(i, f"http://shop.com/item?plain={i}") for i in range(40)] + [(100 + i, f"http://shop.net/es/item?zqzq={i}zq") for i in range(40)]
    rows += [(200, "http://other.org/item?zqzqzqzqzq"), (201, "http://other.org/item?plain=77"), (202, "zqzqzqzqzqzqzq"), (203, None), (204, "")]
    got = {r.page_id: r for r in filter_urls(spark.createDataFrame(rows, "page_id long, url string"), RULES).collect()}
    assert got[200].verdict == "block" and got[201].verdict == "allow"
    assert got[202].verdict == "block" and (got[202].host, got[202].path, got[202].rule) == ("", "", None)
    assert got[203].verdict == got[204].verdict == "allow" and got[203].score is None
