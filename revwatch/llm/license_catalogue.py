"""Built-in licence texts and notices, keyed by SPDX identifier.

These are reference data for corpus scans, not the licence of this library.
"""

from collections.abc import Iterator
from itertools import product
from pathlib import Path

# Common aliases for each licence in titles and one-line notices.
_NAMES = {
    "MIT": ("MIT", "MIT License", "MIT License (MIT)"),
    "ISC": ("ISC", "ISC License"),
    "0BSD": ("BSD Zero Clause License", "Zero-Clause BSD"),
    "BSD-2-Clause": ("BSD 2-Clause License", "Simplified BSD License"),
    "BSD-3-Clause": ("BSD 3-Clause License", "New BSD License"),
    "Apache-2.0": (
        "Apache License, Version 2.0",
        "Apache License 2.0",
        "Apache 2.0 License",
    ),
    "MPL-2.0": ("Mozilla Public License, version 2.0", "Mozilla Public License 2.0"),
    "GPL-2.0": ("GNU General Public License, version 2", "GNU GPL v2", "GPLv2"),
    "GPL-3.0": ("GNU General Public License, version 3", "GNU GPL v3", "GPLv3"),
    "LGPL-2.1": ("GNU Lesser General Public License, version 2.1", "LGPLv2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License, version 3", "LGPLv3"),
    "AGPL-3.0": ("GNU Affero General Public License, version 3", "AGPLv3"),
    "CC0-1.0": ("CC0", "CC0 1.0 Universal"),
    "Unlicense": (),
}
# Creative Commons licence conditions, mapped from abbreviation to full name.
_CREATIVE_COMMONS_NAMES = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
# Phrases that precede the licence name in a one-line notice.
_SUBJECTS = ("", "This work is", "This project is", "This software is", "This file is")
_VERBS = ("licensed under", "released under", "distributed under", "available under")
_ARTICLES = ("", "a", "the", "the terms of the")

# Canonical digests of the full official texts of the long licences.
LONG_TEXT_DIGESTS = {
    "Apache-2.0": "f213b407df637bc294997de205aecfc82e06a5e4ef6d75893ec348ca26dd13c2",
    "CC0-1.0": "888ab175b43ed137ae3c3f8f32a1f0e1677fe31f7a9f09890c39b11b1934ad6c",
    "GFDL-1.3": "cc84a6c6a2b84e8cde0619ed37d987e1a9b39e53ddcaf34f4735e2138dfe6e4a",
    "GPL-2.0": "900758e41e829e2d70e5d6efd9883ea34bd2f990abef5f05b12ece4bafa17d2b",
    "GPL-3.0": "819b06c3996f37850917e7a4bd9811c4ff2e4e1b9fa0722a8cfb495eab6588cf",
    "LGPL-2.1": "b62d04c0ab535d82cb96aefa3f4237155d798a1f839aca5ae98ba49f03f3bc7b",
    "LGPL-3.0": "cb8c0f424bdd5c42a0b18285893829d988e9fb9a00d0cd604a59ebe8da7eeb45",
    "MPL-2.0": "2dca1486b3652fa5c4043c17f6755fcb372a3ea6a1721c5c6dcf83806278116b",
}


def catalogue_texts() -> Iterator[tuple[str, str]]:
    """Yield (SPDX identifier, text) for each variant of a full text, file header or notice."""
    yield "LicenseRef-All-Rights-Reserved", "All rights reserved."
    for path in sorted(Path(__file__).with_name("license_texts").glob("*.txt")):
        spdx_id, text = path.stem.removesuffix("_header"), path.read_text(
            encoding="utf-8"
        )
        titles = map(" ".join, product(("", "The"), _NAMES[spdx_id]))
        yield from ((spdx_id, f"{title}\n{text}") for title in ("", *titles))
    cc_aliases = {
        f"CC-{conditions}-{version}": (
            f"Creative Commons {title} {version} {scope} License",
        )
        for conditions, title in _CREATIVE_COMMONS_NAMES.items()
        for version, scope in (("3.0", "Unported"), ("4.0", "International"))
    }
    for spdx_id, aliases in (_NAMES | cc_aliases).items():
        yield spdx_id, f"SPDX-License-Identifier: {spdx_id}"
        notices = product(_SUBJECTS, _VERBS, _ARTICLES, (spdx_id, *aliases))
        yield from ((spdx_id, " ".join(parts)) for parts in notices)
