"""Small input tables consisting mostly of edge cases.

All data is synthetic, including the deliberately malformed text, HTML and CSV.
"""

import random
from datetime import datetime, timedelta

SEED = 7
NAN, INF = float("nan"), float("inf")
SECONDS_PER_DAY = 86_400
START_TS = 1_485_000_000
LISTING_TS = START_TS + 100 * SECONDS_PER_DAY
CRAWL_TIMESTAMPS = (LISTING_TS + SECONDS_PER_DAY, LISTING_TS + 2 * SECONDS_PER_DAY)
CATALOG_URL = "http://shop.example/catalog/a/"
PRODUCT_IDS = [f"p{number}" for number in range(970, 1030)]
SPONSORED_PRODUCT_ID = PRODUCT_IDS[0]

PRICES = [
    None,
    NAN,
    INF,
    -INF,
    0.0,
    -5.0,
    0.0004,
    99.99,
    100.0,
    499.0,
    499.0,
    550.0,
    899.9,
    2900.0,
    2900.01,
    1.25e7,
]
CPU_SCORES = {
    "Intel Core k7-1": 8900,
    "Intel Core k7-2": 7000,
    "Intel Core k5-1": 4700,
    "Pico 1": 0,
    "Z1": 3000,
    "": 5,
}
GPU_SCORES = {
    "Nvidia GeForce GTX 1080 (SLI) 8 Go de mémoire vive": 10800,
    "GeForce GT 940": 1100,
    "Studio\t7": 0,
    "": 9,
}

# Maps each column to (page label, well-formed values, malformed or rare values).
SPECS = {
    "marque": ("Marque", ["Dell", "Élzéa"], ["DELL", " Dell\xa0", "O'Neil \\ ${x}"]),
    "reference": ("R&eacute;f&eacute;rence", ["UX 13", "G17"], ["ux 13", "100%_"]),
    "prix_public": (
        "Prix\npublic",
        ["1 249,90€", "999 €"],
        ["999 € ", "N/C", "1.299,00€", "€€5€", "0€", "1\xa0300€", "1e999"],
    ),
    "processeur": (
        "Processeur",
        list(CPU_SCORES)[:3],
        ["Pico 1", "Pico 2", "intel  core K7-1 ", "Intel Cre k7-3", "z", "Z1", "Other"],
    ),
    "frequence": (
        "Fréquence",
        ["4 x 2.55 à 3.8 GHz", "2 x 1.25 à 3.1 GHz"],
        ["0 x 1 à 2", "\xa02\tx .5 à 3. GHz", "4x2.5 GHz", "2.9 x 2,4 à 1d"],
    ),
    "pdt_max": (
        "PDT (max.)",
        ["15 W", "45 W"],
        ["15W", "NaN", "+4.5e1 W", "0x1p3 W", "Infinity W"],
    ),
    "memoire_ram": (
        "MÉMOIRE RAM",
        ["8 Go", "16 Go", "4 Go"],
        ["8Go", " 8  Go (max. 32 Go)", "-0.5 Go", "٨ Go"],
    ),
    "puce_graphique_dediee": (
        "Puce graphique dédiée",
        list(GPU_SCORES)[:2],
        [
            "Studio\t7",
            "Quadro 16 Go de mémoire vive",
            "GeForce GT 941",
            "GNvidiaTX 10GT 50",
        ],
    ),
    "stockage": (
        "Stockage",
        ["512 GoSSD", '1000 GoHDD2.5"7200 tr/min 256 GoSSD'],
        [
            '500 GoHDD2.5"5400 tr/min (8 Go cache SSD)',
            "1 ToSSD",
            "99999999999 GoSSD 8 GoSSD",
            "1000 GoHDD",
        ],
    ),
    "resolution": (
        "Résolution",
        ["1920 x 1080", "3840 x 2160"],
        ["1366 x 768", "1920x1080"],
    ),
    "taille": (
        "Taille",
        ['15.6" (39.6 cm)', '13.3" (33.8 cm)', '14" '],
        ['15.6"', "17.3", '12" a" b', "14 pouces"],
    ),
    "dimensions": (
        "Dimensions",
        ["357 x 235 x 11 - 17 mm", "310 x 216 x 13.9 mm"],
        ["0 x 0 x 0 mm", "380 x 256 mm", "355x240x19-? mm", "1x2x-3x9", "1x2x1e-5"],
    ),
    "poids": (
        "Poids",
        ["2.26 kg", "980 g"],
        ["100 g", "99 g", "1,8 kg", "2.1 Kg", "1kkgg"],
    ),
    "usb": (
        " USB\n",
        ["1 Type-C Gen 2 Thunderbolt Charging", "1 Type-C Gen 1 1 Type-C Thunderbolt"],
        ["2 USB 3.0", "Type-C", "Type-C Gen 1"],
    ),
    "composition": (
        "Composition",
        ["Aluminium, Métal", "Plastique"],
        ["Métal, Plastique", "métal"],
    ),
    "date_sortie": (
        "Date",
        ["15/02/2016", "1/1/2017"],
        [
            "31/02/2016",
            "2016-11-03",
            " 1/+2/2015/9",
            "01/03/2017",
            "1/1/99999999999",
            "1/1/0000",
            "1.0/1/2016",
        ],
    ),
    "type_de_dalle": ("Type de dalle", ["IPS"], ["TN"]),
    "anti_reflets": ("Anti-reflets", ["oui", "non"], ["Oui"]),
}
REMARKS = [
    None,
    "",
    " ",
    'a "b", c\\',
    "one\r\ntwo\nthree\rfour",
    '\\"',
    "#1 \t",
    "🙂" * 20_000,
    "null",
    '""',
    "end\r",
    "\n",
]

# Markup that must not be parsed as content, or that contains unclosed elements.
HTML_NOISE = [
    "<!-- <div class='product' id='c'><a class='white' href='c.html'>c</a></div> -->",
    """<SCRIPT>let s = '<div id="specs" class="product"></div>';</script >""",
    '<div class="products-list" id="x"><span>1 < 2</div></b>',
    "<ul><li>a<li>b</ul><br/><img src=a.png>",
    "",
]


def _to_datetime(epoch_seconds):
    return datetime(1970, 1, 1) + timedelta(seconds=epoch_seconds)


def _make_product_url(product_id):
    return f"{CATALOG_URL}{'shared' if product_id.endswith('5') else product_id}.html"


def _make_image_url(rng, product_id):
    return rng.choice([None, "", f"http://img.example/{product_id}.jpg"])


def _make_spec_value(rng, column):
    _, valid_values, edge_cases = SPECS[column]
    return rng.choice(
        valid_values
        if rng.random() < 0.75
        else [*edge_cases, *edge_cases, None, "", " \t"]
    )


def _make_spec_sheets(rng):
    sheets = [
        {
            "product_id": product_id,
            **{column: _make_spec_value(rng, column) for column in SPECS},
        }
        for product_id in PRODUCT_IDS[:44]
    ]
    for column, (_, _, edge_cases) in SPECS.items():
        for sheet, value in zip(sheets[30:], edge_cases):
            sheet[column] = value
    for num_overrides, product_id in zip([0, 0, 1, 1, 2, 2, 3, 3, 4], PRODUCT_IDS[44:]):
        overrides = {
            column: rng.choice([None, None, "other"])
            for column in rng.sample(list(SPECS), num_overrides)
        }
        sheets.append({**sheets[1], "product_id": product_id, **overrides})
    for sheet, remark in zip(sheets, REMARKS):
        sheet["remarques"] = remark
    return [
        *sheets,
        {"product_id": PRODUCT_IDS[54]},
        {**sheets[2], "product_id": "#delisted"},
    ]


def _make_listing_history(rng):
    observations = []
    for day in (0, 3, 10, 10.5, 30, 33, 40, 70, 93, 99):
        snapshot_ts = START_TS + int(day * SECONDS_PER_DAY)
        for product_id in [
            *rng.sample(PRODUCT_IDS[:56], 40),
            *rng.sample(PRODUCT_IDS[:56], 6),
            *[SPONSORED_PRODUCT_ID] * 22,
            "#delisted",
        ]:
            price = (
                rng.choice(PRICES)
                if rng.random() < 0.25
                else rng.choice([500.0, 500.0, 475.0, 610.0])
            )
            image_url = (
                f"http://img.example/family{rng.randrange(25)}.jpg"
                if rng.random() < 0.05
                else _make_image_url(rng, product_id)
            )
            delay = rng.choice([0, 0, 0, 0, 60, 45 * SECONDS_PER_DAY])
            observations.append(
                (
                    product_id,
                    _make_product_url(product_id),
                    image_url,
                    price,
                    snapshot_ts,
                    _to_datetime(snapshot_ts + delay),
                )
            )
    rows = [
        (seen_id, *row)
        for seen_id, row in enumerate(
            sorted(observations, key=lambda row: row[-1]), start=1
        )
    ]
    return rows + rng.sample(rows, 30)


def _render_product_block(rng, product_id):
    opening_tag = rng.choice(
        [
            '<div class="product" id="{}">',
            "<DIV ID={} CLASS='new\tproduct'>",
            '<div title="a > b" id = "{}" class=product>',
        ]
    )
    link = f'<a class="btn white" href="/old/{_make_product_url(product_id).removeprefix(CATALOG_URL)}">x</a>'
    link = rng.choice(
        [link] * 9
        + [
            '<a class="white">x</a>' + link,
            '<a class="white" href="/tablette/t.html">t</a>',
            "",
        ]
    )
    gallery = rng.choice(
        [
            '<div class="gallery"><a href="i.jpg?a=1&amp;b=2"></a></div>',
            '<div class="gallery"></div>',
            "",
        ]
    )
    price = rng.choice(
        [
            "1 599,90&euro;",
            "<b>350</b><sup>&#8364;</sup>",
            "499\xa0€",
            "0€",
            "720€",
            "N/C",
            "1&nbsp;300€",
            "",
        ]
    )
    button = rng.choice(
        [f'<a class="goto">1</a><a class="go">{price}</a><a class="go">1€</a>'] * 5
        + [f'<p><a class="go">{price}', ""]
    )
    return f"{opening_tag.format(product_id)}{gallery}{link}{button}</div>{rng.choice(HTML_NOISE)}"


def _render_result_page(rng, rel):
    blocks = "".join(
        _render_product_block(rng, product_id)
        for product_id in [SPONSORED_PRODUCT_ID, *rng.choices(PRODUCT_IDS, k=20)]
    )
    pagination = (
        ""
        if rel is None
        else f'<a aria-label="Next" rel="9">n</a><a rel="{rel}" aria-label="Next">l</a>'
    )
    return f'<!DOCTYPE html><body>{blocks}<div class="product">advert</div>{pagination}<a aria-label="next" rel="7">'


def _render_detail_page(rng):
    values = {
        label: _make_spec_value(rng, column) for column, (label, _, _) in SPECS.items()
    }
    rows = [
        f'<tr><th scope="row">{label}</th><td> {value}\n</td></tr>'
        for label, value in values.items()
        if value is not None
    ]
    rows += rng.sample(
        [
            "<TR><TH class=k scope=row><b>Garantie</b></TH><TD>2&nbsp;ans\t <i>sur site</i></TD><TD>x</TD></TR>",
            '<tr><th scope="row">Poids</th></tr>',
            '<tr><th scope="row">Sans valeur</th></tr><tr><th scope="row">Version</th><td>2</td></tr>',
            '<tr><th scope="row">&nbsp;</th><td>blank</td></tr><tr><th scope="row">(...)</th><td>no name</td></tr>',
            '<tr><th scope="col">Titre</th><td>heading</td></tr>',
            '<tr><th scope="row">Prix</th><td>clash</td></tr><tr><th scope="row">URL</th><td>clash</td></tr>',
            """<tr><th scope="row">Port n° 2, `d'appoint` ${a}</th><td></td></tr>""",
        ],
        3,
    )
    href = rng.choice(
        [
            "/go/4",
            "../go/4",
            "//host.example/4",
            "https://s.example/a/../b?",
            "sortie?o=1&amp;v=2",
        ]
    )
    logo = rng.choice(
        [
            '<img alt="Shop &amp; Co">',
            '<img alt=" SHOP &amp; co">',
            '<img alt="Brika">',
            '<img alt=" ">',
            "<img>",
        ]
    )
    offer = rng.choice(
        [
            f'<img alt="photo"><a class="price" href="{href}">{logo}</a>',
            logo,
            '<a class="price">',
        ]
    )
    results = rng.choice(
        [f'<div class="panel"><div class="row">{offer}</div></div>'] * 5
        + ['<div class="panel"></div><div class="row">']
    )
    table = rng.choice(["".join(rows)] * 8 + ["", "".join(rows[:4])])
    suffix = rng.choice(
        [
            '</table></div><table><tr><th scope="row">Poids</th><td>colis</td></tr></table>',
            "",
        ]
    )
    return f'{rng.choice(HTML_NOISE)}<div id="results">{results}</div><div id="specs"><table>{table}{suffix}'


def _render_chip_page(*scores):
    cells = "".join(
        f'<td style="text-align: center"><span>{score}</span><span>1</span></td>'
        for score in scores
    )
    return f'<table><tr><td style="text-align:center"><span>12</span></td>{cells}</tr></table>'


def _make_fetch_attempts(rng, start_ts, render, count):
    """Generate fetch attempts with gaps at or near the 30-minute, one-hour and one-day boundaries."""
    fetches = []
    for _ in range(count):
        start_ts += rng.choice([0, 5, 1800, 1800.001, 3600, 3600.001, SECONDS_PER_DAY])
        fetches.append(
            {
                "fetched_at": _to_datetime(start_ts),
                "html": render() if rng.random() < 0.7 else None,
            }
        )
    return fetches


def _add_fetch_ids_and_duplicates(rng, fetches):
    rng.shuffle(fetches)
    rows = [
        {**fetch, "fetch_id": fetch_id}
        for fetch_id, fetch in enumerate(fetches, start=1)
    ]
    return rows + rng.sample(rows, len(rows) // 10)


def _make_listing_pages(rng):
    last_page_rels = {
        CATALOG_URL: " 4 nofollow",
        **{
            f"http://shop.example/{index}/": rel
            for index, rel in enumerate(["+2", "0", "2.0", None])
        },
    }
    fetches = []
    for crawl_ts in CRAWL_TIMESTAMPS:
        for catalog_url, rel in last_page_rels.items():
            page = {"catalog_url": catalog_url, "crawl_ts": crawl_ts}
            fetches.append(
                {
                    **page,
                    "url": catalog_url,
                    "fetched_at": _to_datetime(crawl_ts),
                    "html": _render_result_page(rng, rel),
                }
            )
            for page_no in (
                (None, 0, 1, 2, 4, 5) if catalog_url == CATALOG_URL else (1,)
            ):
                attempts = _make_fetch_attempts(
                    rng, crawl_ts, lambda rel=rel: _render_result_page(rng, rel), 2
                )
                url = catalog_url if page_no is None else f"{catalog_url}{page_no}"
                fetches += [
                    {**page, **attempt, "page_no": page_no, "url": url}
                    for attempt in attempts
                ]
    unreachable_url = "http://shop.example/down/"
    return _add_fetch_ids_and_duplicates(
        rng,
        [
            *fetches,
            {
                "catalog_url": unreachable_url,
                "url": unreachable_url,
                "crawl_ts": CRAWL_TIMESTAMPS[-1],
                "fetched_at": _to_datetime(CRAWL_TIMESTAMPS[-1]),
            },
        ],
    )


def _make_detail_pages(rng):
    fetches = [
        {**attempt, "url": _make_product_url(product_id)}
        for product_id in PRODUCT_IDS[:55]
        for attempt in _make_fetch_attempts(
            rng,
            CRAWL_TIMESTAMPS[0],
            lambda: _render_detail_page(rng),
            50 if product_id == SPONSORED_PRODUCT_ID else rng.randint(1, 3),
        )
    ]
    return _add_fetch_ids_and_duplicates(rng, fetches)


def _make_chip_pages(rng):
    pages = [
        ("cpu?name=Intel+Core+k7-1", 0, _render_chip_page(1)),
        ("cpu?name=Intel+Core+k7-1", 1, _render_chip_page("\n 9100 ", 2000)),
        ("cpu?name=Intel+Core+k7-1", 2, None),
        ("cpu?name=Intel+Core+k7-2", 0, _render_chip_page("+7100")),
        ("cpu?name=Intel+Core+k5-1", 0, _render_chip_page("8,900", 5)),
        ("cpu?name=Pico+1", 0, _render_chip_page()),
        ("cpu?name=", 0, _render_chip_page(7777)),
        ("gpu?name=Nvidia+GeForce+GTX+1080+", 0, _render_chip_page(3, 10001)),
        ("gpu?name=GeForce+940", 0, _render_chip_page(3, "NA")),
        ("gpu?name=Quadro+1", 0, _render_chip_page(4445)),
        ("gpu?name=Studio7", 0, _render_chip_page(9, 650)),
        ("gpu?name=GNvidiaTX+1050", 0, _render_chip_page(4445)),
    ]
    return _add_fetch_ids_and_duplicates(
        rng,
        [
            {
                "url": f"http://chips.example/{path}",
                "fetched_at": _to_datetime(CRAWL_TIMESTAMPS[0] + offset_seconds),
                "html": html,
            }
            for path, offset_seconds, html in pages
        ],
    )


def _make_backup_files():
    header = ",url,image_url,prix\n"
    return [
        (
            "b/listing_100.csv",
            header
            + 'p1,"u,1","say ""hi""",9.5\n\np1,"u,1",,N/C\np1,"u,1",,N/C\n,u,i,1\np2,u\np3,u,i,1,extra\n',
        ),
        (
            "b/listing_old_0200.csv",
            ',prix,url\r\np1," 1e2 ", u \r\np2,"1 099,90","two\r\nlines"\r\n\r\n"",1,u\r\np4,nan,""',
        ),
        (
            "listing_300.csv",
            header
            + 'p5,15.6" x,\\,-0\np6,"'
            + 'long ""text"" ' * 5000
            + '",,1e999\np7,"cut off',
        ),
        ("b/listing_400.csv", ""),
        ("b/listing_500.csv", header),
        *(
            (path, header + "p9,u,i,1\n")
            for path in (
                "listing_1/cpu_1.csv",
                "b/Listing_1.csv",
                "b/listing_1.csv.tmp",
                "b/listing_x.csv",
            )
        ),
    ]


def _make_profiles():
    return [
        {
            "profile_id": 1,
            "price_basis": "price_min",
            "cpu_above": 3000,
            "screen_from": 13.3,
            "screen_to": 15.6,
            "page_start": 3,
        },
        {
            "profile_id": 2,
            "price_basis": "list_price",
            "brand_not": "Dell",
            "type_c_pattern": r"Gen \d|^$",
            "page_start": -4,
        },
        {
            "profile_id": 3,
            "price_basis": "price",
            "gpu_above": 0,
            "res_from": 1920,
            "model_has": "UX",
            "url_lacks": "shared",
        },
        {"profile_id": 4, "price_basis": "price", "type_c_pattern": "Gen ("},
        {"profile_id": 5, "price_basis": "cheapest"},
        {"profile_id": 6, "price_basis": "list_price", "brand_is": "O'Neil \\ ${x}"},
        {"profile_id": 7, "price_basis": "list_price", "page_start": 2_000_000_000},
    ]


def _make_rules():
    rules = [
        (1, "chosen_price", "log", True, -3.0, None, None),
        (1, "ram_gb", "sqrt_asym", False, 0.5, None, None),
        (1, "sshd", "linear", True, 0.2, None, None),
        (1, "brand", "one_of", True, 1.0, None, ["Dell", None, "O'Neil \\ ${x}"]),
        (1, "year", "equal", False, 0.7, 2017.0, None),
        (2, "chosen_price", "log_asym", True, -1.0, None, None),
        (2, "chosen_price", "log_asym", True, -1.0, None, None),
        (2, "price", "below", True, 0.3, 0.0, None),
        (2, "gpu_label", "contains", False, 0.4, None, [""]),
        (2, "product_id", "contains", False, 0.1, None, ["7", "8"]),
        (3, "cores", "above", False, 2.0, 2.0, None),
        (3, "cores", "cubic", True, 1.0, None, None),
        (3, "battery", "linear", True, 1.0, None, None),
        (3, "brand", "linear", False, 1.0, None, None),
        (3, "cores", "contains", False, 1.0, None, ["2"]),
        (3, "cores", "linear", True, None, None, None),
        (3, "cores", "above", False, 1.0, None, None),
        (3, "material", "contains", False, 1.0, None, []),
        (4, "height", "sqrt", True, 1.0, None, None),
        (99, "cores", "linear", True, 1.0, None, None),
    ]
    return [(rule_id, *rule) for rule_id, rule in enumerate(rules, start=1)]


def tables(seed=SEED):
    """Generate the rows of every input table for `write_tables`."""
    rng = random.Random(seed)
    prices = [
        *PRICES,
        *(
            rng.choice([440.0, 450.0, 499.0, 720.0, 1500.0])
            for _ in PRODUCT_IDS[len(PRICES) :]
        ),
    ]
    rng.shuffle(prices)
    image_names = [
        f"{product_id}{rng.choice(['.jpg', '.jpg', '.JPG', '.jpg.tmp'])}"
        for product_id in PRODUCT_IDS[:40]
    ]
    return {
        "listing_pages": _make_listing_pages(rng),
        "detail_pages": _make_detail_pages(rng),
        "chip_pages": _make_chip_pages(rng),
        "listing_history": _make_listing_history(rng),
        "current_listing": [
            (
                product_id,
                _make_product_url(product_id),
                _make_image_url(rng, product_id),
                price,
                LISTING_TS,
            )
            for product_id, price in zip(PRODUCT_IDS, prices)
        ],
        "spec_sheets": _make_spec_sheets(rng),
        "cpu_scores": list(CPU_SCORES.items()),
        "gpu_scores": list(GPU_SCORES.items()),
        "image_files": [
            (name, rng.choice([0, 9000]), _to_datetime(START_TS))
            for name in [*image_names, ".jpg", "gone.jpg", PRODUCT_IDS[3]]
        ],
        "backup_files": _make_backup_files(),
        "buyer_profiles": _make_profiles(),
        "scoring_rules": _make_rules(),
    }


def make_single_product_tables():
    """Generate tables with a single observation of one product, to cover the zero-variance case."""
    sheet = {column: valid_values[0] for column, (_, valid_values, _) in SPECS.items()}
    return tables() | {
        "listing_history": [
            (
                1,
                SPONSORED_PRODUCT_ID,
                _make_product_url(SPONSORED_PRODUCT_ID),
                None,
                600.0,
                START_TS,
                _to_datetime(START_TS),
            )
        ],
        "current_listing": [
            (
                SPONSORED_PRODUCT_ID,
                _make_product_url(SPONSORED_PRODUCT_ID),
                None,
                499.0,
                LISTING_TS,
            )
        ],
        "spec_sheets": [{"product_id": SPONSORED_PRODUCT_ID, **sheet}],
    }
