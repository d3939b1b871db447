"""Edge-case rows appended to the sample tables. All rows, including the malformed ones, are synthetic test data."""

from datetime import datetime
from itertools import count

_ids = count(2**62 + 1)

EDGE_CASE_TEXTS = [
    "",
    " \t ",
    "\N{NO-BREAK SPACE} padded\N{IDEOGRAPHIC SPACE}words \N{NARROW NO-BREAK SPACE}",
    "UNwant\N{LATIN SMALL LETTER E WITH ACUTE}d,running e\N{COMBINING ACUTE ACCENT} \N{COMBINING ACUTE ACCENT}",
    "ah博推zz 🙂🙂 ΟΔΟΣ İstanbul ﬁn x² Ｋ",
    "zero\N{ZERO WIDTH SPACE}width bell\a \a \N{REPLACEMENT CHARACTER}",
    "under_score back\\slash \\u \\12; _ __ ``quoted'' ''' 3.14, 1,000 a-b $5",
    "a" * 201 + " " + "b" * 200,
    "the the the the an a.the",
]


def _make_upload_rows(area: str, filename: str, *lines: str) -> list[dict]:
    return [
        {
            "line_id": next(_ids),
            "folder": area,
            "path": f"/made-up/{filename}",
            "line": line,
        }
        for line in lines
    ]


def _make_object(label, *corners, crowd=False, area=2000.0) -> dict:
    return {
        "label": label,
        "is_crowd": crowd,
        "area": area,
        **dict(zip(("ymin", "xmin", "ymax", "xmax"), corners)),
    }


def _make_candidate(label, score, *corners) -> dict:
    return {
        "label": label,
        "score": score,
        **dict(zip(("ymin", "xmin", "ymax", "xmax"), corners)),
    }


def _make_photo(**overrides) -> dict:
    defaults = {
        "uri": "gs://made-up/a.jpg",
        "tags": [],
        "height": 128,
        "width": 256,
        "objects": [],
        "candidates": [],
    }
    return {
        "image_id": next(_ids),
        "class_id": 3,
        "pixels": bytes(range(64, 256)),
        **defaults,
        **overrides,
    }


def _make_request(
    model: str,
    body: str | None,
    timestamp: datetime = datetime(2024, 3, 31, 2, 30, 59, 999999),
) -> dict:
    return {
        "request_id": next(_ids),
        "received_at": timestamp,
        "model": model,
        "body": body,
    }


def _make_question(
    answers: list[tuple[str, int]], submitted: str | None = None, **overrides
) -> dict:
    return {
        "id": f"made-up-{next(_ids)}",
        "question": "When?",
        "is_impossible": not answers,
        "answers": [{"text": text, "answer_start": start} for text, start in answers],
        "submitted": submitted,
        "no_answer_prob": None if submitted is None else 0.5,
        **overrides,
    }


def _lines(corpus: str, split: str, side: str, texts: list[str]) -> list[dict]:
    return [
        {
            "line_id": next(_ids),
            "corpus": corpus,
            "split": split,
            "side": side,
            "line": text,
        }
        for text in texts
    ]


_CENTRAL_AIR_FEATURES_JSON = '"yearbuilt": [1990, null], "overallqual": [7, 2.5e0]'
_TYPED_JSON_PREFIX = '"labels": ["a.b", "c"], "types": '
_CONTEXT = "  🙂 He lived (2203-2290). \a in\N{NO-BREAK SPACE}the 19, town\N{NARROW NO-BREAK SPACE}town"

EDGE_CASE_ROWS = {
    "documents": [
        {"doc_id": next(_ids), "text": text}
        for text in [None, "\n\nOne.\r\n\a\nTwo!\n", *EDGE_CASE_TEXTS]
    ],
    "forum_comments": [
        {
            "comment_id": f"odd{i}",
            "split": split,
            "parent_id": parent_id,
            "body": text,
            "author": text,
            "score": 1.0,
        }
        for i, (text, split, parent_id) in enumerate(
            zip(
                [*EDGE_CASE_TEXTS, "word " * 300],
                ["train", "eval"] * 5,
                ["t1_odd4", "t1_odd4", "t1", "t3", "t1-odd6"] * 2,
            )
        )
    ]
    * 2,
    "ad_lines": [
        {
            "line_id": next(_ids),
            "split": split,
            "line": "\t".join([*label, number, *[""] * 12, *['"x'] * 26]),
        }
        for split, label in (
            ("train", ["1"]),
            ("eval", ["01"]),
            ("predict", []),
            ("predict", ["0"]),
        )
        for number in ("", "-" + "9" * 18, "9" * 19, "+1", " 1", "１", "-")
    ],
    "ratings": [
        {
            "line_id": next(_ids),
            "user_id": user,
            "movie_id": movie,
            "rating": rating,
            "rated_at": time,
        }
        for user in (2**63 - 1, -7)
        for movie, rating, time in [
            (16, None, None),
            (50, 5.0, 1),
            (50, 5.0, 1),
            (2**61, 0.5, 1),
            (2**60, 4.5, 0),
        ]
        * 6
    ],
    "movies": [
        {
            "movie_id": 2**61,
            "genres": "|War||War|Children's|war",
            "embedding": [0.0] * 16,
        }
    ],
    "photos": [
        _make_photo(
            tags=[None, " joma", "gosu", "gosu", "GOSU", ""],
            pixels=bytes([255] * 192),
            sample_weight=0.0,
        ),
        _make_photo(uri=".hidden", pixels=b""),
        _make_photo(
            uri="no/suffix.",
            objects=[
                _make_object(1, 0, 0, 0.5, 0.5),
                _make_object(1, 0, 0, 0.5, 0.5, area=1024.0),
                _make_object(1, 0, 0, 1, 1, crowd=True),
                _make_object(2, 0.5, 0.5, 0.25, 0.25),
                _make_object(2, 0.5, 0.5, 0.5 + 2**-9, 0.5 + 2**-9),
                _make_object(3, -0.5, 0.75, 1.5, 1.25),
                _make_object(None, 0, 0, 1, 1),
            ],
            candidates=[
                _make_candidate(1, 0.5, 0, 0, 64, 64),
                *[_make_candidate(1, 0.5, 0, 0, 64, 128)] * 3,
                _make_candidate(2, None, 0, 0, 9, 9),
                _make_candidate(2, 0.03125, 0, 0, 9, 9),
                _make_candidate(2, 1.0, 9, 9, 0, 0),
            ],
        ),
        _make_photo(
            objects=[_make_object(4, 0, 0, 1, 1)],
            candidates=[_make_candidate(4, 0.25, 0, 0, 128, 250)] * 150
            + [
                _make_candidate(
                    4 + i % 2,
                    0.75,
                    i // 32 * 4,
                    i % 32 * 4,
                    i // 32 * 4 + 3,
                    i % 32 * 4 + 3,
                )
                for i in range(600)
            ],
        ),
    ],
    "pages": [
        {"page_id": next(_ids), "url": url}
        for url in ["://", "a://b?c/d#e?f#g", "x#y://h#", "plain", None] * 40
    ],
    "predict_requests": [
        *(
            _make_request("air_linear", body)
            for body in (
                ' {"instances": [[1990, 5, 7.5, 1e3]]}\n',
                '{"instances": [[1990, 5, 7, 1500]]} trailing',
                '{"instances": [[1990, 5, 7, 1500]]}, 1',
                '{"instances": [[1990, 5, 7, 1500]]}]',
                '{"instances": 1, "instances": [[1900, 1, 1, 100]]}',
                '{"instances": [[1990, 5, 7, NaN]]}',
                '{"instances": [[1990, 5, true, 1]]}',
                '{"instances": [[1990, 5, 7, 1500], 3]}',
                '{"instances": [[1990, 5, 7, 1500], null]}',
                '{"instances": [[1990, 5, 7, 1500]], "inputs": null}',
                '{"instances": "[[1990, 5, 7, 1500]]"}',
                '{"Instances": [[1990, 5, 7, 1500]]}',
                "",
                "null",
                '{"labels": null}',
                '{"instances": [[1, null]], '
                + _TYPED_JSON_PREFIX
                + '["int64", "datatime64"]}',
                '{"instances": [[null, "x"]], '
                + _TYPED_JSON_PREFIX
                + '["float64", "text"]}',
                '{"instances": [[null, "x"]], '
                + _TYPED_JSON_PREFIX
                + '["int64", "text"]}',
                '{"instances": [[1.0, "x"]], '
                + _TYPED_JSON_PREFIX
                + '["int64", "text"]}',
                '{"instances": [[1, 2]], ' + _TYPED_JSON_PREFIX + '["int64", "text"]}',
                '{"instances": [[1, null]], '
                + _TYPED_JSON_PREFIX
                + '["int64", "bool"]}',
                '{"instances": [[1]], ' + _TYPED_JSON_PREFIX + '["int64", "text"]}',
                '{"instances": [[1, "x", null]], '
                + _TYPED_JSON_PREFIX
                + '["int64", "text"]}',
            )
        ),
        *(
            _make_request("air_trees", body, datetime(2024, 1, 31))
            for body in (
                '{"inputs": [{'
                + _CENTRAL_AIR_FEATURES_JSON
                + '}, {}, {"other": [1]}]}',
                '{"inputs": [{' + _CENTRAL_AIR_FEATURES_JSON + ', "other": [1]}]}',
                '{"inputs": [{' + _CENTRAL_AIR_FEATURES_JSON + ', "grlivarea": 5}]}',
                '{"inputs": [{' + _CENTRAL_AIR_FEATURES_JSON + "}, [1]]}",
                '{"inputs": [{' + _CENTRAL_AIR_FEATURES_JSON + "}, null]}",
                '{"inputs": [{"yearbuilt": []}]}',
                '{"instances": [[1990, 5, 7, 1500]]}',
            )
        ),
        _make_request("wordpieces", "{}"),
        _make_request("AIR_LINEAR", None),
    ],
    "qa_articles": [
        {"article_id": next(_ids), "paragraphs": []},
        {
            "article_id": next(_ids),
            "paragraphs": [
                {
                    "context": _CONTEXT,
                    "qas": [
                        _make_question(
                            [("2203", _CONTEXT.index("2203"))],
                            "The 2203!",
                            question="why " * 70,
                        ),
                        _make_question([("19", _CONTEXT.index("19,"))], "19 19"),
                        _make_question([(" 🙂", 1)], ""),
                        _make_question([("He ", 4)], "a an"),
                        _make_question(
                            [("in\N{NO-BREAK SPACE}the", _CONTEXT.index("in"))]
                        ),
                        _make_question(
                            [("town", len(_CONTEXT) - 3), ("the", -1)], "the"
                        ),
                        _make_question([("town", 2**31 - 1)], "town town"),
                        _make_question([("the", 0)], "."),
                        _make_question(
                            [], "", start_logits=[1.0] * 10, end_logits=[1.0] * 10
                        ),
                        _make_question([], " ", is_impossible=False),
                    ],
                },
                {
                    "context": "kri " * 900 + "end",
                    "qas": [_make_question([("end", 3600)])],
                },
            ],
        },
    ],
    "parallel_lines": [
        *_lines("odd", "train", "source", EDGE_CASE_TEXTS),
        *_lines("odd", "train", "target", EDGE_CASE_TEXTS[::-1]),
        *_lines("odd", "dev", "source", ["☃ unseen ж\\_", *EDGE_CASE_TEXTS[1:]]),
        *_lines("odd", "dev", "target", EDGE_CASE_TEXTS),
        *_lines(
            "odd", "dev", "output", [text.upper()[:-2] for text in EDGE_CASE_TEXTS]
        ),
        *_lines("one-sided", "train", "source", ["alone"]),
        *_lines("silent", "dev", "target", ["something"]),
        *_lines("silent", "dev", "output", [""]),
        *_lines("short", "dev", "target", ["one two three"]),
        *_lines("short", "dev", "output", ["three one"]),
    ],
    "run_log": [
        {
            "run_id": "odd",
            "name": name,
            "value": value,
            "logged_at": datetime(2024, 3, 31, 2, 0, second),
        }
        | {"global_step": step, "extras": [], "status": status}
        for name, value, second, step, status in [
            ("status", None, 9, None, "zombie"),
            ("status", None, 9, None, "failure"),
            ("status", None, 1, None, "success"),
            ("accuracy", float("nan"), 1, 1, None),
            ("accuracy", float("inf"), 1, 3, None),
            ("train_step", 8.0, 2, 10, None),
            ("train_step", 16.0, 2, 10, None),
            ("train_step", 8.0, 2, 20, None),
            ("train_step", 8.0, 4, 6, None),
        ]
    ],
    "upload_lines": [
        *_make_upload_rows(
            "exports", "quoted.txt", 'a;"b\\";c",d', "it's;x", "'a;b';\"open"
        ),
        *_make_upload_rows(
            "records",
            "records.json",
            '{"id": 9223372036854775808, "lotarea": 2147483648, "yearbuilt": 1990.0}',
            '{"saleprice": 1e3, "neighborhood": 7}',
            '{"id": 1, "id": -0, "ID": 5, "lotarea": true, "saleprice": "5", "neighborhood": ""}',
            '[{"id": 1}, 2]',
            '[{"id": 1}, null]',
            '[{}, {"id": [1]}]',
            '{"id": 1} {"id": 2}',
            '"text"',
        ),
        *_make_upload_rows(
            "feeds",
            "feeds.xml",
            '<r xmlns:x="u"><town xmlns="v" b="1" a="2"/><h><x:town>no</x:town><price> +12 </price></h><!-- c --></r>',
            "<r><room>a<room><![CDATA[<b>]]></room>tail</room><h><price>-1.5e3</price><town>NaN</town></h></r>",
            "<r><h></r>",
        ),
        *_make_upload_rows(
            "logs",
            "server.log",
            "x 12024-01-01T00:00:00Z INFO 1.2.3.4 GET / 200 5ms 7ms",
            "2024-01-01T00:00:00Z info",
        ),
        *_make_upload_rows(
            "evals",
            "run.log",
            '{"global_step": 1, "a": 1, "a": false, "": 2.5, "A": -1e-3, "b": {"c": 1}}',
            '{"global_step": 1.0, "a": 1}',
            '{"global_step": true, "a": 1}',
            '{"global_step": 2}',
        ),
        *_make_upload_rows(
            "entailment",
            "pairs.tsv",
            "a\tb\tneutral",
            "kri " * 200 + "\t\a\tcontradictory",
            '"\t' + "kri " * 200 + "\tneutral",
        ),
        *_make_upload_rows(
            "census",
            "people.test",
            "|title",
            "\t, a,  , b, -1, c, d, e, f, g, 0, 0, 0, h, >50K.. ",
            "18" + ", " * 14 + ">50K.",
        ),
    ],
}
