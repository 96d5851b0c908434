"""Naive reference implementations of the page jobs, using a tree built with the standard library's HTML parser."""

import csv
import functools
import io
import math
import re
from datetime import timedelta
from html.parser import HTMLParser
from urllib.parse import urljoin, urlsplit

from shelfrank.sources.schemas import SPEC_LABELS
from tests.support import group_by_key, read_table


class Node:
    def __init__(self, tag=None, attributes=(), parent=None):
        self.tag = tag
        self.parent = parent
        self.children = []
        self.attributes = {name: value or "" for name, value in reversed(attributes)}

    def select(self, tag, **wanted):
        matches = []
        for child in self.children:
            if isinstance(child, Node):
                if child.tag == tag and all(
                    child.has(name, value) for name, value in wanted.items()
                ):
                    matches.append(child)
                matches += child.select(tag, **wanted)
        return matches

    def has(self, name, value):
        if name == "cls":
            return value in self.attributes.get("class", "").split()
        return self.attributes.get(name.replace("_", "-")) == value

    def first(self, tag, **wanted):
        return (self.select(tag, **wanted) or [MISSING_NODE])[0]

    def last(self, tag, **wanted):
        return (self.select(tag, **wanted) or [MISSING_NODE])[-1]

    def __getitem__(self, name):
        return self.attributes.get(name)

    @property
    def text(self):
        if self is MISSING_NODE:
            return None
        return "".join(
            child if isinstance(child, str) else child.text for child in self.children
        )


MISSING_NODE = Node()


class TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.root = self.open = Node()

    def handle_starttag(self, tag, attrs):
        self.open.children.append(node := Node(tag, attrs, self.open))
        if tag not in ("br", "hr", "img", "input", "link", "meta"):
            self.open = node

    def handle_endtag(self, tag):
        node = self.open
        while node and node.tag != tag:
            node = node.parent
        if node:
            self.open = node.parent

    def handle_data(self, data):
        if self.open.tag not in ("script", "style"):
            self.open.children.append(data)


@functools.lru_cache(maxsize=2000)
def tree(html):
    builder = TreeBuilder()
    builder.feed(html)
    builder.close()
    return builder.root


def parse_int(text):
    return int(text) if re.fullmatch(r"[+-]?[0-9]+", (text or "").strip()) else None


def number(text):
    if re.fullmatch(
        r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", (text or "").strip()
    ):
        return float(text) if math.isfinite(float(text)) else None
    return None


def read_sorted_fetches(folder, table):
    fetches_by_id = {fetch.fetch_id: fetch for fetch in read_table(folder, table)}
    return sorted(
        fetches_by_id.values(), key=lambda fetch: (fetch.fetched_at, fetch.fetch_id)
    )


def read_successful_fetches(folder, table):
    return [
        fetch for fetch in read_sorted_fetches(folder, table) if fetch.html is not None
    ]


def read_pages_by_url(folder, table):
    return {fetch.url: fetch for fetch in read_successful_fetches(folder, table)}


def read_result_pages(folder):
    return {
        (fetch.crawl_ts, fetch.catalog_url, fetch.page_no): fetch
        for fetch in read_successful_fetches(folder, "listing_pages")
    }


def get_page_counts(folder):
    counts = {}
    for (crawl_ts, catalog_url, page_no), fetch in read_result_pages(folder).items():
        if page_no is None:
            tokens = (
                tree(fetch.html).last("a", aria_label="Next")["rel"] or ""
            ).split()
            if tokens and parse_int(tokens[0]) is not None:
                counts[crawl_ts, catalog_url] = parse_int(tokens[0])
    return counts


def get_expected_pages(folder):
    return [
        (*catalog_key, page_no)
        for catalog_key, count in sorted(get_page_counts(folder).items())
        for page_no in range(1, count + 1)
    ]


def get_latest_crawl_ts(folder):
    return max(
        (fetch.crawl_ts for fetch in read_table(folder, "listing_pages")), default=None
    )


def blocks(html):
    for position, block in enumerate(tree(html).select("div", cls="product"), start=1):
        href = block.first("a", cls="white")["href"]
        if block["id"] is None:
            status = "no_id"
        elif href is None:
            status = "no_link"
        else:
            status = "tablet" if "tablette" in href else "kept"
        image_url = block.first("div", cls="gallery").first("a")["href"]
        yield position, block["id"], href, image_url, block.first(
            "a", cls="go"
        ).text, status


def products(fetch):
    for _, product_id, href, image_url, price_text, status in blocks(fetch.html):
        if status == "kept":
            price = number(
                (price_text or "").strip("€").replace(" ", "").replace(",", ".")
            )
            yield product_id, fetch.catalog_url + href.split("/")[-1], image_url, price


def snapshots(folder):
    pages = read_result_pages(folder)
    latest_rows = {
        (key[0], row[0]): row
        for key in get_expected_pages(folder)
        if key in pages
        for row in products(pages[key])
    }
    return [(crawl_ts, *row) for (crawl_ts, _), row in latest_rows.items()]


def get_latest_listing(folder):
    latest_crawl_ts = get_latest_crawl_ts(folder)
    return [
        (*row, crawl_ts)
        for crawl_ts, *row in snapshots(folder)
        if crawl_ts == latest_crawl_ts
    ]


def specs(html):
    sheet = {}
    for row in tree(html).first("div", id="specs").select("tr"):
        label = (row.first("th", scope="row").text or "").replace("\n", " ").strip()
        value = row.first("td").text
        if label:
            sheet[re.sub(r"[().]", "", label.lower().replace(" ", "_"))] = (
                value and re.sub("[\n\t\xa0]", " ", value).strip()
            )
    return sheet


def extract_sheets_by_url(folder):
    return {
        url: sheet
        for url, fetch in read_pages_by_url(folder, "detail_pages").items()
        if (sheet := specs(fetch.html))
    }


def get_spec_values(sheet):
    return [sheet.get(label) for label in SPEC_LABELS.values()]


def extract_offers(folder):
    for url, fetch in read_pages_by_url(folder, "detail_pages").items():
        offer = (
            tree(fetch.html)
            .first("div", id="results")
            .first("div", cls="panel")
            .first("div", cls="row")
        )
        if offer is not MISSING_NODE:
            href = offer.first("a", cls="price")["href"]
            yield url, offer.last("img")["alt"], (
                href if href is None or urlsplit(href).scheme else urljoin(url, href)
            )


def _find_score_cells(pages, url):
    return (
        tree(pages[url].html).select("td", style="text-align: center")
        if url in pages
        else []
    ) or [MISSING_NODE]


def cpu_scores(folder, names):
    pages = read_pages_by_url(folder, "chip_pages")
    for name in {name or "" for name in names}:
        url = "http://chips.example/cpu?name=" + name.replace(" ", "+")
        yield name, url, parse_int(
            _find_score_cells(pages, url)[0].first("span").text
        ) or 0


def gpu_scores(folder, names):
    pages = read_pages_by_url(folder, "chip_pages")
    for name in {name or "" for name in names}:
        model = name.replace("GT ", "").replace("\t", "")
        url = "http://chips.example/gpu?name=" + re.sub(
            "[0-9] Go de mémoire vive", "", model.replace(" (SLI)", "")
        ).replace(" ", "+")
        base_score = (
            parse_int(_find_score_cells(pages, url)[-1].first("span").text) or 0
        )
        yield name, url, int(
            base_score
            * (1.2 if "(SLI)" in model else 1)
            * (0.9 if re.search("10[5-8]0", model) else 1)
        )


def parse_backup_rows(folder):
    for file in read_table(folder, "backup_files"):
        name_match = re.fullmatch(
            r"listing.*_([0-9]+)\.csv", file.file_path.split("/")[-1]
        )
        records = [
            record
            for record in csv.reader(io.StringIO(file.csv_text, newline=""))
            if record
        ]
        for record in records[1:] if name_match else ():
            if len(record) == len(records[0]) and record[0]:
                fields = dict(zip(records[0], record))
                url, image_url, price = (
                    fields.get(key) or None for key in ("url", "image_url", "prix")
                )
                yield file.file_path, int(name_match[1]), record[
                    0
                ], url, image_url, number(price)


def live_listing(folder):
    fetches = read_successful_fetches(folder, "listing_pages")
    return {
        row[0]: (*row, fetch.fetch_id) for fetch in fetches for row in products(fetch)
    }.values()


def live_specs(folder):
    latest_fetches = {
        fetch.url: fetch
        for fetch in read_successful_fetches(folder, "detail_pages")
        if specs(fetch.html)
    }
    return [
        (url, *pair, fetch.fetch_id)
        for url, fetch in latest_fetches.items()
        for pair in specs(fetch.html).items()
    ]


def follow_ups(folder):
    detail_fetches = group_by_key(
        read_successful_fetches(folder, "detail_pages"), lambda fetch: fetch.url
    )
    for fetch in read_successful_fetches(folder, "listing_pages"):
        for url in {url for _, url, _, _ in products(fetch)}:
            fetch_times = (
                detail_fetch.fetched_at for detail_fetch in detail_fetches[url]
            )
            times_in_window = (
                time
                for time in fetch_times
                if timedelta(0) <= time - fetch.fetched_at <= timedelta(hours=24)
            )
            yield fetch.fetch_id, url, fetch.fetched_at, min(
                times_in_window, default=None
            )
