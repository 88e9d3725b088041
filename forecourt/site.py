"""Site configuration for parsing pages: base URL, CSS class names and field labels."""

import json
from collections.abc import Mapping
from dataclasses import dataclass, field
from pathlib import Path

# Record field -> label shown next to its value on a listing page.
DEFAULT_LABELS = {
    "make": "Make",
    "model": "Model",
    "fuel": "Fuel",
    "transmission": "Transmission",
    "color": "Color",
    "car_class": "Class",
    "km": "Km",
    "used_since": "Used since",
    "body_style": "Body Style",
    "city": "City",
}


class InvalidSelectorError(ValueError):
    """Raised when a selector has an unknown name or is not an XPath expression that selects nodes."""


@dataclass(frozen=True)
class IndexLayout:
    """CSS classes that locate links on an index page. Each must match the entire class attribute.

    ``xpaths`` overrides individual class-based ``selectors`` with custom XPath expressions.
    """

    listing_class: str = "newCarListUnit_header"
    pager_class: str = "pagination pagination-right"
    active_class: str = "active"
    xpaths: Mapping[str, str] = field(default_factory=dict)

    def selectors(self) -> dict[str, str]:
        """Return the layout's XPath selectors, keyed by name."""
        active_item = f"//{xpath_step('div', self.pager_class)}//{xpath_step('li', self.active_class)}"
        class_selectors = {
            "listing_hrefs": f"//{xpath_step('div', self.listing_class)}/span/a/@href",
            "next_hrefs": f"{active_item}/following-sibling::li[1]/a/@href",
        }
        return _apply_xpath_overrides(class_selectors, self.xpaths)


@dataclass(frozen=True)
class DetailLayout:
    """CSS classes and labels that locate record fields on a listing page.

    ``xpaths`` overrides individual class-based ``selectors``, for example with inferred replacements.
    """

    title_class: str = "usedCarTitleWrap"
    price_box_class: str = "usedUnitPriceNumb"
    price_class: str = "usedUnitCarPrice"
    item_class: str = "DescDataItem"
    label_class: str = "DescDataSubTit"
    value_class: str = "DescDataVal"
    labels: Mapping[str, str] = field(default_factory=DEFAULT_LABELS.copy)
    xpaths: Mapping[str, str] = field(default_factory=dict)

    def selectors(self) -> dict[str, str]:
        """Return the layout's XPath selectors, keyed by name."""
        item = xpath_step("div", self.item_class)
        price_box = xpath_step("div", self.price_box_class)
        class_selectors = {
            "titles": f"//{xpath_step('div', self.title_class)}/h1/text()",
            "prices": f"//{price_box}//{xpath_step('span', self.price_class)}/text()",
            "labels": f"//{item}//{xpath_step('span', self.label_class)}/text()",
            "values": f"//{item}//{xpath_step('span', self.value_class)}/text()",
        }
        return _apply_xpath_overrides(class_selectors, self.xpaths)


INDEX_LAYOUT = IndexLayout()
DETAIL_LAYOUT = DetailLayout()


@dataclass(frozen=True)
class Site:
    """A site to crawl. Hrefs are appended to ``base_url`` and restricted to ``allowed_domains``."""

    base_url: str
    allowed_domains: tuple[str, ...]
    index: IndexLayout = INDEX_LAYOUT
    detail: DetailLayout = DETAIL_LAYOUT

    @classmethod
    def from_file(cls, path: str) -> "Site":
        """Load a site from a JSON config file. ``index`` and ``detail`` only need to specify non-default values."""
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        layouts = IndexLayout(**config.get("index", {})), DetailLayout(
            **config.get("detail", {})
        )
        return cls(config["base_url"], tuple(config["allowed_domains"]), *layouts)


def xpath_step(tag: str, css_class: str | None) -> str:
    """Build an XPath step for a tag whose class attribute equals ``css_class``. None disables the class filter."""
    if css_class is None:
        return tag
    if "'" not in css_class:
        return f"{tag}[@class='{css_class}']"
    # XPath 1.0 has no escape sequences, so insert apostrophes with concat().
    concat_args = ', "\'", '.join(f"'{part}'" for part in css_class.split("'"))
    return f"{tag}[@class=concat({concat_args})]"


def _apply_xpath_overrides(
    selectors: dict[str, str], overrides: Mapping[str, str]
) -> dict[str, str]:
    if unknown_names := sorted(set(overrides) - set(selectors)):
        raise InvalidSelectorError(
            f"the layout has no selectors {unknown_names}, only {list(selectors)}"
        )
    return {**selectors, **overrides}
