"""A small crawl dataset of edge cases. All data, including the malformed files, is synthetic."""

import json
import math
from datetime import timedelta

import numpy as np

from dishworth.imaging import png
from dishworth.models.serving import SAVED_HEAD_ARCHITECTURE
from tests import tiny_onnx
from tests.support import EPOCH

NAN, INF = math.nan, math.inf


def make_crawl_path(
    area: str, name: str, day: int = 1, zone: str = "porto", job: str = "job-1"
) -> str:
    return f"b/data/{area}/menus.example/store/alba/{zone}/{job}/2023-01-{day:02d}T10:00:00/{name}"


def file(path: str, content: str | bytes) -> dict:
    return {"path": path, "modified_at": EPOCH, "content": content}


def item(
    store: str,
    row_index: int,
    day: int = 1,
    zone: str = "porto",
    job: str = "job-1",
    **overrides,
):
    return {
        "file_path": make_crawl_path("processed", f"{store}-menu.csv", day, zone, job),
        "city": "alba",
        "zone": zone,
        "store": store,
        "menu_row": row_index,
        "crawled_at": EPOCH + timedelta(days=day),
        "id": row_index,
        "name": f"dish {row_index}",
        "price_fractional": 100.0 * (row_index + 1),
        **overrides,
    }


def make_listing_row(path: str, size: int = 10, minutes: float = 0) -> dict:
    return {
        "path": path,
        "size_bytes": size,
        "modified_at": EPOCH + timedelta(minutes=minutes),
    }


def dish(**overrides) -> dict:
    return {
        "id": "7",
        "name": "Pizza",
        "categoryId": "1",
        "popular": False,
        "available": True,
        "isSignatureExclusive": False,
        "modifierGroupIds": [],
        "productInformation": "",
        "price": {"code": "EUR", "fractional": 850},
    } | overrides


def document(items, **overrides) -> str:
    address = {
        "address1": "Via 1",
        "postCode": "007",
        "neighborhood": "",
        "city": "A",
        "country": "Z",
    }
    restaurant = {
        "id": "1",
        "name": 'Da "Gino", è qui',
        "hasOrderNotes": True,
        "menuDisabled": False,
        "deliversToCustomerLocation": True,
        "menuId": 22,
        "drnId": "d",
        "currencyCode": "EUR",
        "currencySymbol": "€",
        "location": {"cityId": 1, "zoneId": 2**40, "address": address},
    } | overrides
    menu = {"menuPage": {"menu": {"meta": {"restaurant": restaurant, "items": items}}}}
    return json.dumps(
        {"data": {"page": "/menu", "buildId": 5, "props": {"initialState": menu}}}
    )


def _make_document_rows() -> list[dict]:
    valid_json = document(
        [dish(), dish(), dish(id=8, description=' a,"b"\r\n\\c 🍝 ', price={})]
    )
    contents = {
        "plain": valid_json + "\r\n \t\r\n" + document([]) + "\n",
        "numbers": document(
            [dish(modifierGroupIds=["a,b", 5], maxSelection=2.5, Name=[])]
        ),
        "nulls": document([dish(image=None, priceDiscounted={"fractional": None})]),
        "no-items": document([]),
        "twice-keyed": valid_json.replace('"page"', '"page": 1, "page"'),
        "empty": "",
        "late": "\n" + valid_json,
        "cut": valid_json[:-1],
        "trailing": valid_json + " x",
        "closed-early": valid_json + "]",
        "two": f"{valid_json},{valid_json}",
        "list": f"[{valid_json}]",
        "single-quotes": "{'data': {}}",
        "not-a-number": '{"data": NaN}',
        "bare": " {} ",
        "data-is-text": '{"data": "gone"}',
        "null-list": document(None),
        "list-is-object": document({}),
        "list-is-text": document("[]"),
        "text-flag": document([dish()], menuDisabled="false"),
        "no-location": document([dish(name=None)], location=None),
        "bad-items": document(
            [
                dish(),
                None,
                "dish",
                dish(price=None),
                dish(price="850"),
                dish(price={"fractional": "850"}),
                dish(price={"fractional": 8.5}),
                dish(popular=1),
                dish(name=True),
                dish(description={}),
                dish(image=[]),
                dish(modifierGroupIds=[None]),
                dish(modifierGroupIds="a"),
            ]
        ),
    }
    return [
        *[
            file(make_crawl_path("content", f"{name}.jsonlines"), c)
            for name, c in contents.items()
        ],
        file(
            make_crawl_path("content", "plain.jsonlines", day=2),
            document([dish()], name="Newer"),
        ),
        file(make_crawl_path("content", "plain.jsonlines", day=3), "timed out"),
        file(
            make_crawl_path("content", "a.jsonlines.jsonlines", zone="content"),
            valid_json,
        ),
        file(make_crawl_path("content", "deeper/plain.jsonlines"), valid_json),
        file(make_crawl_path("content", "plain.jsonlines\n"), valid_json),
    ]


def _make_csv_file_rows() -> list[dict]:
    contents = {
        "gino": ',name,id,price_fractional\n9,"a, ""b""\r\nc",1.0,-1.5\r\n\r\n\n3, NA ,2,850\n',
        "007": '\N{BYTE ORDER MARK}id,name,name,Description,extra,extra\n1,first,second,d\n""\n',
        "types": "id,available,price_fractional,name\n1,TRUE,1\n1.5,,\n9223372036854775808\n"
        '-9223372036854775808,fAlSe\n,yes\n,,NaN\n,,"1,5"\n 1\n"1\n"\n1,true,2,x,\n,,,5" a\\\n',
        "unclosed": 'name,id\nfine,1\n"never ends,2\nnor,3\n',
        "tail": 'name,description\n"a"b,"c"\n \n,',
        "empty": "",
        "blank": "\r\n\n",
        "header": '"id","name"',
        "all-bad": "id\nx\n",
    }
    return [
        *[
            file(make_crawl_path("processed", f"{n}-menu.csv", 2), c)
            for n, c in contents.items()
        ],
        file(make_crawl_path("processed", "gino-menu.csv", 20), "name\nshort menu\n"),
        file(make_crawl_path("processed", "gino-menu.csv", 25), "id\nx\n"),
        file(
            make_crawl_path("processed", "old-menu.csv", 1, "007"), "name\ntoo late\n"
        ),
        file(
            make_crawl_path("processed", "old-menu.csv", 5, "007"),
            "name\nstored already\n",
        ),
        file(
            make_crawl_path("processed", "caffè-menu.csv", 1, "a=b %41*"),
            "name\nnull\n",
        ),
        file(
            make_crawl_path("processed", "gino-store.csv"),
            "location_address_postCode,menuId\n007,3\n",
        ),
        file(make_crawl_path("processed", "bad-store.csv"), "menuDisabled\n0\n"),
        file(make_crawl_path("processed", "-menu.csv"), "name\nno store\n"),
        file(make_crawl_path("processed", "gino-menu.csv.bak"), "name\ncopy\n"),
    ]


def _make_page_rows() -> list[dict]:
    data_script = '<script id="__NEXT_DATA__">{"è": "&amp;"}</script>'
    decoy_script = '<script id="__NEXT_DATA__">decoy</script>'
    pages = {
        "plain.html": f"<!DOCTYPE html>{data_script}{decoy_script}",
        "empty.html": "",
        "first-empty.html": f"<script id=__NEXT_DATA__></script>{data_script}",
        "commented.html": f"<!-- {decoy_script} -->1 < 2{data_script}",
        "in-script.html": f"<script>x = '<script id=\"__NEXT_DATA__\">'</script>{data_script}",
        "in-attribute.html": f"<a title='{decoy_script}'>{data_script}",
        "in-style.html": f"<style>{decoy_script}</style>{data_script}",
        "look-alike.html": f'<script data-id="__NEXT_DATA__" x=" id=__NEXT_DATA__"></script>{data_script}',
        "after-id.html": f'<script id="a" title="__NEXT_DATA__">no</script>{data_script}',
        "shouting.html": "<SCRIPT a='>'\nID = 'x__NEXT_DATA__2'> a</b>\r\n</SCRIPT >",
        "longer-tag.html": '<scripts id="__NEXT_DATA__">no</scripts>',
        "small-id.html": '<script id="__next_data__">no</script>',
        "twice.html.html": data_script,
        "refused.htm": data_script,
        "deeper/page.html": data_script,
    }
    prefix = "b/data/response/menus.example/location/alba/data/job-1"
    return [
        {"path": f"{prefix}/{n}", "modified_at": EPOCH, "html": h}
        for n, h in pages.items()
    ]


def _make_item_rows() -> list[dict]:
    return [
        *[item("gino", 0, description="two\nlines\r")] * 3,
        item("gino", 1, name=None, description=""),
        item("gino", 2, description="🍝" * 4096, price_fractional=None),
        item("gino", 3, description="é" * 8193, price_fractional=NAN, id=None),
        item("gino", 0, day=9, price_fractional=0.0),
        item("gino", 1, day=9, id=0, price_fractional=-5.0),
        item("gino", 0, day=9, job="job-0", price_fractional=7.0),
        item("gino", 0, day=17, price_fractional=100.0, name="Dish 0"),
        item("gino", 2, day=17, price_fractional=INF),
        item("007", 2),
        item("old", 0, day=5, zone="007"),
        item("far", 0, zone="Porto"),
        item("far", 0, zone="isola"),
        item("far", 0, zone=""),
        item("bare", 0, file_path="bare-menu.csv"),
    ]


def _make_listing_rows() -> list[dict]:
    image_names = (
        "gino-0.jpeg",
        "gino-0.jpeg",
        "gino-000.PNG",
        "gino-1.jpg",
        "007-2.jpeg",
        "7-2.jpeg",
    )
    invalid_names = (
        "gino-1",
        "gino-1.tar.gz",
        "gino.jpeg",
        f"gino-{'9' * 19}.jpeg",
        "gino-3.jpeg\n",
    )
    checkpoints = (
        "b=9.5",
        "a=9.50",
        "c=10",
        "d=nan",
        "e=1-v1",
        "f=1.",
        "g=1e-3",
        "sub/h=-2",
    )
    return [
        *[
            make_listing_row(make_crawl_path("images", name))
            for name in (*image_names, *invalid_names)
        ],
        make_listing_row(make_crawl_path("images", "gino-0.jpeg", 17), 0, 60),
        make_listing_row(make_crawl_path("images", "gino-0.png", 17), 5, 59.9999),
        make_listing_row(make_crawl_path("images", "plain-2.jpeg")),
        make_listing_row(make_crawl_path("images", "far-0.jpeg", zone="Porto")),
        make_listing_row(make_crawl_path("images", "lone-0.jpeg", zone="nowhere")),
        *[
            make_listing_row(f"b/m/{name.replace('=', '-avg_val_loss=')}.ckpt")
            for name in checkpoints
        ],
        make_listing_row("b/avg_val_loss/other=1.ckpt"),
        make_listing_row("avg_val_loss=3.ckpt"),
        *[
            make_listing_row(path)
            for path in (
                "top.txt",
                "b/.json",
                "b/..json",
                "b.json/x",
                "/b//c/",
                "b/X.CSV",
            )
        ],
        make_listing_row("b/empty/nothing.csv", 0),
        *[
            make_listing_row(f"b/data/data/content/{name}.jsonlines")
            for name in ("a", "a", "b", "c.jsonlines")
        ],
        make_listing_row("b/data-interim/data/processed/a-menu.csv"),
        make_listing_row("b/data/data/processed/a-store.csv", 0),
        make_listing_row("b/data/data/processed/b-store.csv"),
        make_listing_row("b/data/data/processed/c-menu.csv.jsonlines"),
    ]


def _make_picture_rows() -> list[dict]:
    def make_png(width: int, height: int) -> bytes:
        return png.encode(
            np.random.default_rng(0).integers(0, 256, (height, width, 3), np.uint8)
        )

    contents = {
        "gino-0.jpeg": make_png(40, 50),
        "gino-1.jpg": make_png(900, 301),
        "007-2.jpeg": make_png(1, 1400)[:2000],
        "cut-0.jpeg": make_png(5, 5)[:20],
        "empty-0.jpeg": b"",
        "error-0.jpeg": b"<html>403</html>",
        "stray.jpeg": make_png(1, 1),
    }
    return [
        file(make_crawl_path("images", name), content)
        for name, content in contents.items()
    ]


def _make_dataset_rows() -> list[dict]:
    rows = [
        *[
            (
                "a_z_s_10",
                "gino-0.jpeg",
                1000.0,
                41.0,
                14.0,
                "Tè  TÈ\ttè\v\fcaldo\r",
                "train",
            )
        ]
        * 2,
        ("a_z_s_10", "gino-1.jpg", None, None, None, None, "train"),
        ("a_z_s_2", "007-2.jpeg", NAN, 41.0, 14.0, "", "train"),
        ("a_z_s_2", "007-2.jpeg", None, 41.0, 14.0, ' "x", \\ ', "train"),
        (
            "a_z_s_2",
            "007-2.jpeg",
            -50.0,
            NAN,
            NAN,
            "a\N{NO-BREAK SPACE}b " * 5,
            "train",
        ),
        ("a_z_s_3", "cut-0.jpeg", 500.0, 41.0, 14.0, " ", "dev"),
        ("a_z_s_4", "empty-0.jpeg", 200.0, None, 14.0, "tè nuovo", "dev"),
        *[("a_z_s_2", "007-2.jpeg", 300.0, 41.0, 14.0, "caldo", "test")] * 2,
        ("b_z_s_0", "error-0.jpeg", None, 41.0, 14.0, "🍝", "test"),
        ("c", "unfetched-0.jpeg", NAN, 41.0, 14.0, None, "test"),
        ("🍝_z_s_0", "unfetched-0.jpeg", INF, 41.0, 14.0, "x", "test"),
        ("\N{FULLWIDTH TILDE}", "unfetched-0.jpeg", 0.0, 41.0, 14.0, "x", "test"),
    ]
    columns = ("item_id", "img_path", "price_fractional", "lat", "lon", "txt", "split")
    return [
        dict(zip(columns, (row[0], make_crawl_path("images", row[1]), *row[2:])))
        for row in rows
    ]


def _make_encoding_rows() -> list[dict]:
    rng = np.random.default_rng(1)
    txt = rng.normal(size=48).tolist()
    img = rng.normal(size=64).tolist()
    vectors = {
        "a_z_s_10": (txt, img),
        "a_z_s_2": (txt[::-1], img[::-1]),
        "a_z_s_3": ([3.0] * 48, [3.0] * 64),
        "a_z_s_4": (txt[1:], img),
        "huge": ([1e30 * x for x in txt], img),
        "null": (None, img),
        "empty": (txt, []),
        "holed": ([None, *txt[1:]], img),
        "not-a-number": (txt, [NAN, *img[1:]]),
        "endless": ([-INF, *txt[1:]], [*img[1:], INF]),
        "swapped": (img, txt),
    }
    return [
        {
            "item_id": item_id,
            "encoded_at": EPOCH,
            "txt_vec": txt_vec,
            "img_vec": img_vec,
        }
        for item_id, (txt_vec, img_vec) in vectors.items()
    ]


def head_weights() -> list[dict]:
    rng = np.random.default_rng(2)
    return [
        {
            "layer": name,
            "unit": unit,
            "bias": rng.normal(),
            "weights": rng.normal(size=num_inputs),
        }
        for name, (num_units, num_inputs) in SAVED_HEAD_ARCHITECTURE.shapes.items()
        for unit in reversed(range(num_units))
    ]


def _make_submission_rows() -> list[dict]:
    test_prices = [
        (row["item_id"], row["price_fractional"])
        for row in _make_dataset_rows()
        if row["split"] == "test"
    ]
    rows = [
        *[
            ("r1", "mean_baseline", item_id, price, 300.0)
            for item_id, price in test_prices
        ],
        *[
            ("r1", "Trees", "a_z_s_2", 300.0, predicted)
            for predicted in (290.0, 330.0, None)
        ],
        ("r1", "Trees", "unknown", 5.0, 6.0),
        ("r1", "head", "a_z_s_2", 310.0, 280.0),
        ("r1", "head", "c", None, 1.0),
        ("r1", "twin", "a_z_s_2", 300.0, 270.0001),
        ("r1", "apart", "elsewhere", 1.0, 2.0),
        ("r1", "broken", "a_z_s_2", 300.0, NAN),
        ("r1", "broken", "b_z_s_0", NAN, -INF),
        ("r2", "head", "a_z_s_2", 300.0, 301.0),
    ]
    columns = ("run_id", "model", "item_id", "true_price", "pred_price")
    return [dict(zip(columns, row)) for row in rows]


def make_training_log_row(
    model: str, metric: str, epoch: int, loss: float | None, **overrides
) -> dict:
    entry = {"run_id": "r", "model": model, "trial": 0, "epoch": epoch, "batch": 0}
    return entry | {"metric": metric, "loss": loss, "logged_at": EPOCH} | overrides


def _make_training_log_rows() -> list[dict]:
    plateau_losses = [5.0, 4.0, *[4.0] * 10, 1.0]
    return [
        *[
            make_training_log_row("stalled", "val_loss", epoch, loss)
            for epoch, loss in enumerate(plateau_losses)
        ],
        *[
            make_training_log_row("sparse", "val_loss", epoch * 30_000, loss)
            for epoch, loss in enumerate(plateau_losses)
        ],
        *[
            make_training_log_row("nearly", "val_loss", epoch * 2, loss)
            for epoch, loss in enumerate(plateau_losses[:11])
        ],
        *[make_training_log_row("flat", "val_loss", epoch, 2.0) for epoch in range(11)],
        *[make_training_log_row("uneven", "val_loss", 0, 8.0, batch_rows=32)] * 2,
        make_training_log_row("uneven", "val_loss", 0, 2.0, batch=1, batch_rows=8),
        make_training_log_row("uneven", "val_loss", 0, 2.0, batch=2, batch_rows=0),
        make_training_log_row("uneven", "val_loss", 0, NAN, batch=3, batch_rows=32),
        make_training_log_row("uneven", "val_loss", 1, None),
        make_training_log_row("uneven", "val_loss", 2, 1.0),
        make_training_log_row("uneven", "train_loss", 0, INF, batch_rows=32),
        *[
            make_training_log_row("trees", "dev_rmse", epoch, loss)
            for epoch, loss in enumerate(plateau_losses)
        ],
        *[
            make_training_log_row("trees", "dev_rmse", e, loss, trial=7)
            for e, loss in ((0, 3), (20, 1), (29, 2))
        ],
        *[
            make_training_log_row("trees", "dev_rmse", e, 2.0, trial=449)
            for e in (65_530, 65_539, 65_540)
        ],
        make_training_log_row("trees", "dev_rmse", 0, 0.5, trial=450),
        make_training_log_row("trees", "dev_rmse", 0, 1.5, trial=8, batch=1),
        make_training_log_row("lost", "dev_rmse", 0, NAN),
    ]


def _make_gazetteer_rows() -> list[dict]:
    places = [
        (1, "Alba", None, 44.0, 8.0, 90),
        (2, "ALBA", "Porto", 1.0, 1.0, None),
        (4, "alba", "porto", 2.0, 2.0, 50),
        (3, "Alba ", "PORTO", 3.0, 3.0, 50),
        (5, "Alba", "Porto", None, None, 99),
        (6, "Other", "Porto", 6.0, 6.0, 99),
    ]
    return [
        dict(zip(("place_id", "city", "zone", "lat", "lon", "importance"), p))
        for p in places
    ]


def tables() -> dict[str, list[dict]]:
    coordinates = [
        ("porto", 45.0, 9.0),
        ("porto ", 1.0, 1.0),
        ("007", 0.0, 0.0),
        ("isola", NAN, 9.0),
    ]
    return {
        "location_pages": _make_page_rows(),
        "store_documents": _make_document_rows(),
        "csv_files": _make_csv_file_rows(),
        "menu_items": _make_item_rows(),
        "bucket_objects": _make_listing_rows(),
        "image_files": _make_picture_rows(),
        "zone_coordinates": [
            {"city": "alba", "zone": zone, "lat": lat, "lon": lon}
            for zone, lat, lon in coordinates
        ],
        "dataset_rows": _make_dataset_rows(),
        "item_encodings": _make_encoding_rows(),
        "head_weights": head_weights(),
        "submissions": _make_submission_rows(),
        "training_log": _make_training_log_rows(),
        "gazetteer": _make_gazetteer_rows(),
        "encoder_files": tiny_onnx.encoder_files(),
    }
