"""Line parsing: the cases of the original parser, checked row by row."""

from __future__ import annotations

import pytest
from topic_rows import topic_frame

from logwatch.operators import ingest as ing


def _parse(spark, fn, values):
    df = fn(topic_frame(spark, values)).orderBy("offset").collect()
    return df


def test_request_lines(spark):
    # Made-up log lines for the test, including deliberately broken ones.
    lines = [
        "101000,event:view,requestUri:/a,ip:10.0.0.1,userId:7",
        " 102000 ,event: view ,requestUri: /a ,ip:10.0.0.2,userId: 8 ",
        "103000,x:view,y:/b,z:10.0.0.1,w:7,extra",
        "104000,event:view,requestUri:http://h/p,ip:fe80::1,userId:7",
        "105000,event: ,requestUri:/a,ip:10.0.0.1,userId:7",
        "106000,event:,requestUri:/a,ip:10.0.0.1,userId:7",
        "107000,event:view,requestUri:/a,ip:10.0.0.1,userId:3000000000",
        "abc,event:view,requestUri:/a,ip:10.0.0.1,userId:7",
        "108000,event:view,requestUri:/a",
        "",
        None,
        "109000\t,event:view\t,requestUri:/t,ip:1,userId:\t9",
        "110000,event:view,requestUri:/a,ip:10.0.0.1,userId:7,,,",
    ]
    rows = _parse(spark, ing.parse_requests, lines)
    got = [(r.reject_reason, r.ts and int(r.ts.timestamp() * 1000), r.event, r.req_uri, r.ip, r.user_id) for r in rows]
    assert got[0] == (None, 101000, "view", "/a", "10.0.0.1", 7)
    assert got[1] == (None, 102000, "view", "/a", "10.0.0.2", 8)
    assert got[2] == (None, 103000, "view", "/b", "10.0.0.1", 7)
    assert got[3] == (None, 104000, "view", "http", "fe80", 7)
    assert got[4][0] is None and got[4][2] == ""
    assert got[5][0] == "value"
    assert got[6][0] == "user"
    assert got[7][0] == "time"
    assert got[8][0] == "fields"
    assert got[9][0] == "fields"
    assert got[10][0] == "fields"
    assert got[11] == (None, 109000, "view", "/t", "1", 9)
    assert got[12][0] is None


def test_keep_colons(spark):
    lines = [
        "104000,event:view,requestUri:http://h/p,ip:fe80::1,userId:7",
        "104000,event:view,requestUri:/a,ip:,userId:7",
        "104000,event:view,requestUri:/a,ip,userId:7",
    ]
    rows = _parse(spark, lambda d: ing.parse_requests(d, keep_colons=True), lines)
    assert (rows[0].req_uri, rows[0].ip) == ("http://h/p", "fe80::1")
    assert rows[1].reject_reason == "value"
    assert rows[2].reject_reason == "value"


def test_login_lines(spark):
    lines = [
        "1000,event:login,requestUri:/login,ip:10.0.0.1,username:7,fail",
        "2000,,,ip:10.0.0.1,username:7,FAIL",
        "3000,a,b,ip:10.0.0.1,username: 7,fail",
        "4000,a,b,ip:10.0.0.1,username:7,",
        "event:login,requestUri:/login,ip:10.0.0.1,username:7,fail",
        " 5000,a,b,ip:10.0.0.1,username:7,fail",
        "6000,a,b,ip,username:7,fail",
        "7000,a,b,ip:1,username:9223372036854775808,fail",
        "8000,a,b,ip:1,username:-9223372036854775808,fail ",
    ]
    rows = _parse(spark, ing.parse_logins, lines)
    got = [(r.reject_reason, r.user_id, r.ip, r.outcome) for r in rows]
    assert got[0] == (None, 7, "10.0.0.1", "fail")
    assert got[1] == (None, 7, "10.0.0.1", "FAIL")
    assert got[2][0] == "user"
    assert got[3][0] == "fields"
    assert got[4][0] == "fields"  # only five fields once the time is missing
    assert got[5][0] == "time"
    assert got[6][0] == "value"
    assert got[7][0] == "user"
    assert got[8] == (None, -9223372036854775808, "1", "fail ")


def test_rule_lines(spark):
    lines = [
        "1,add,{userId#ip},10,2",
        "1,delete,{userId},0,0",
        "1,delete",
        "2,pause,{ip},10,2",
        "3,add,{country},10,2",
        "4,add,{},10,2",
        "5,update,{ userId},10,2",
        "6,add,{ip},abc,2",
        "7,add,{ip##},10,2",
        "8,pause,{whatever},10,2",
    ]
    rows = _parse(spark, ing.parse_rule_changes, lines)
    got = [(r.reject_reason, r.rule_id, r.action, r.key_names) for r in rows]
    assert got[0] == (None, 1, "add", ["userId", "ip"])
    assert got[1] == (None, 1, "delete", ["userId"])
    assert got[2][0] == "fields"
    assert got[3] == (None, 2, "pause", ["ip"])
    assert got[4][0] == "field_name"
    assert got[5] == (None, 4, "add", [])
    assert got[6][0] == "field_name"
    assert got[7][0] == "number"
    assert got[8] == (None, 7, "add", ["ip"])
    assert got[9][0] is None


def test_copies_count_once(spark):
    msgs = topic_frame(spark, ["1000,a:b,c:d,e:f,g:1", "2000,a:b,c:d,e:f,g:2"])
    doubled = msgs.unionByName(msgs)
    ok = ing.accepted(ing.parse_requests(doubled), ing.REQUEST_COLUMNS)
    assert ok.count() == 2


def test_strict_mode_raises(spark):
    msgs = topic_frame(spark, ["1000,a,b,ip:1,username:7,fail", "bad line"])
    with pytest.raises(ing.RejectedLinesError, match="offset=1"):
        ing.fail_on_rejects(ing.parse_logins(msgs), ing.LOGIN_COLUMNS)
    ok = topic_frame(spark, ["1000,a,b,ip:1,username:7,fail"])
    assert ing.fail_on_rejects(ing.parse_logins(ok), ing.LOGIN_COLUMNS).count() == 1


def test_plain_text_lines(spark, tmp_path):
    # Made-up lines written to a text file for the test.
    path = tmp_path / "req.log"
    path.write_text("101000,event:view,requestUri:/a,ip:1,userId:7\nnot a line\n")
    from logwatch.sources.topics import read_lines

    parsed = ing.parse_requests(read_lines(spark, str(path))).collect()
    assert sorted(r.reject_reason or "ok" for r in parsed) == ["fields", "ok"]
