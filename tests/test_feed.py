"""Tests for parsing feed responses. All bodies, including malformed ones, are synthetic."""

from __future__ import annotations

from decimal import Decimal

from quotelake.operators import quotes
from quotelake.sources import feed
from quotelake.sources.schemas import FEED_LOOKUPS, FEED_RESPONSES
from tests.helpers import (
    create_df,
    collect_as_dict,
    quote,
    response,
    collect_sorted_rows,
)

VALID_BODY = '{"data":[{"id":"a"}]}'


def create_responses_df(spark, *bodies):
    return create_df(
        spark, FEED_RESPONSES, [response(n, body) for n, body in enumerate(bodies)]
    )


def test_parse_polls_requires_strictly_valid_json(spark):
    bodies_by_status = {
        "ok": [VALID_BODY, f" \n{VALID_BODY}\r\n", '{"data":[null]}', '{"data":[1]}']
        + ['{"x":{"y":[]},"data":[{}]}'],
        "empty": [
            "{}",
            '{"data":[]}',
            '{"data":null}',
            '{"data":{"id":"a"}}',
            '{"data":"[1]"}',
        ]
        + ["null", "7", '"text"', f"[{VALID_BODY}]", '{"Data":[{}]}'],
        "malformed": [
            None,
            "",
            "  ",
            "<html>",
            VALID_BODY[:-1],
            VALID_BODY + "x",
            VALID_BODY + "]}",
            VALID_BODY + VALID_BODY,
        ]
        + [
            f"{VALID_BODY},{VALID_BODY}",
            VALID_BODY.replace('"', "'"),
            '{"data":[{"id":NaN}]}',
            '{"data":[{},]}',
        ]
        + [
            '{"data":[{"id":"a\nb"}]}',
            '{"data":[{}],"x":"\\q"}',
            '{"data":[{"rank":01.5}]}',
        ],
    }
    cases = [
        (body, status) for status, bodies in bodies_by_status.items() for body in bodies
    ]
    polls_df = feed.parse_polls(
        create_responses_df(spark, *(body for body, _ in cases))
    )
    statuses = collect_as_dict(polls_df, "poll_id", "status")
    assert [(body, statuses[n]) for n, (body, _) in enumerate(cases)] == cases


def test_failed_request_yields_no_quotes_despite_valid_body(spark):
    rows = [
        response(n, VALID_BODY, status=status)
        for n, status in enumerate([399, 400, None])
    ]
    assert collect_sorted_rows(
        feed.extract_list_quotes(create_df(spark, FEED_RESPONSES, rows * 2)), "poll_id"
    ) == [(0,)]


def test_non_object_elements_preserve_array_positions(spark):
    body = [
        1,
        quote("a"),
        '{"id":"in a string"}',
        [quote("in a list")],
        None,
        quote("a"),
    ]
    quotes_df = feed.extract_list_quotes(create_responses_df(spark, body))
    assert collect_as_dict(quotes_df, "position", "id") == dict.fromkeys(
        range(1, 7)
    ) | {2: "a", 6: "a"}


def test_limit_keeps_first_quotes_of_each_response(spark):
    responses_df = create_responses_df(
        spark, [quote("c"), quote("b"), quote("a")], [quote("d")], []
    )
    assert collect_sorted_rows(
        feed.extract_list_quotes(responses_df, limit=2), "id"
    ) == [("b",), ("c",), ("d",)]


def test_json_values_are_extracted_losslessly_as_strings(spark):
    body = (
        '{"data":[{"id":"\\u00e9\\t ","rank":0,"symbol":true,"name":"say \\"rank\\":1.50,",'
        '"priceUsd":123456789012.123456785,"supply":1.50,"explorer":"","bridge":{"id":"inner"}}]}'
    )
    row = feed.extract_list_quotes(create_responses_df(spark, body)).first()
    assert (row.id, row.rank, row.symbol, row.name) == (
        "é\t ",
        "0",
        "true",
        'say "rank":1.50,',
    )
    assert (row.price_usd, row.supply, row.explorer) == (
        "123456789012.123456785",
        "1.50",
        "",
    )


def test_lookup_requires_object_in_data_field(spark):
    bodies = [
        '{"data":{"id":"other"}}',
        '{"data":{}}',
        VALID_BODY,
        '{"data":null}',
        '{"data":{"id":"a"',
    ]
    rows = [
        {"lookup_id": n, "requested_id": "a", "http_status": 200, "body": body}
        for n, body in enumerate(bodies)
    ]
    quotes_df = feed.extract_lookup_quotes(create_df(spark, FEED_LOOKUPS, rows * 2))
    assert collect_as_dict(quotes_df, "lookup_id", "id") == {0: "other", 1: None}


def test_validation_reports_invalid_fields_and_keeps_valid_quotes(spark):
    invalid_quotes = {
        "id,name,priceUsd,symbol": None,
        "id": quote("x" * 51),
        "symbol": quote(symbol="x" * 21),
        "explorer,name": quote(name="x" * 101, explorer="x" * 256),
        "priceUsd": quote(priceUsd=""),
        "rank": quote(rank="1.0"),
        "maxSupply,supply,vwap24Hr": quote(
            supply="1e12", maxSupply="-1e12", vwap24Hr="NaN"
        ),
        "marketCapUsd,volumeUsd24Hr": quote(
            marketCapUsd="1e18", volumeUsd24Hr="1,204.5"
        ),
        "changePercent24Hr": quote(changePercent24Hr="999999.99995"),
    }
    valid_quotes = [
        quote("😀" * 50, priceUsd=0, rank=""),
        quote("", symbol="", priceUsd="0.123456785"),
    ]
    validated_df = quotes.validate(
        feed.explode_polls(
            create_responses_df(spark, [*invalid_quotes.values(), *valid_quotes], "{}")
        )
    )
    assert collect_as_dict(
        quotes.select_rejected_quotes(validated_df), "position", "bad_fields"
    ) == dict(enumerate(invalid_quotes, 1))
    assert collect_sorted_rows(
        quotes.select_accepted_quotes(validated_df), "price_usd"
    ) == [(0,), (Decimal("0.12345679"),)]
    summary = collect_sorted_rows(
        quotes.summarise_polls(validated_df), "status", "total", "loaded", "errors"
    )
    assert summary == [("empty", 0, 0, 0), ("ok", 11, 2, 9)]
