"""Text templates for detecting common licences, labelled by SPDX identifier.

Each entry is a standard one-line notice, a paragraph that is often quoted alone, or one of the full
texts in `license_bodies`.
"""

from importlib.resources import files

_STANDARD_WORDING = (
    ("LicenseRef-Proprietary", "All rights reserved."),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction, including without limitation the rights to use, copy, modify, merge, "
        "publish, distribute, sublicense, and/or sell copies of the Software, and to permit "
        "persons to whom the Software is furnished to do so, subject to the following conditions:",
    ),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies.",
    ),
    (
        "BSD-2-Clause",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met:",
    ),
    (
        "BSD-3-Clause",
        "Neither the name of the copyright holder nor the names of its contributors may be used "
        "to endorse or promote products derived from this software without specific prior written "
        "permission.",
    ),
    (
        "Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this '
        "file except in compliance with the License.",
    ),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    (
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
)

_TITLES = {
    "MIT": "the MIT License",
    "ISC": "the ISC License",
    "BSD-2-Clause": "the BSD 2-Clause License",
    "BSD-3-Clause": "the BSD 3-Clause License",
    "Apache-2.0": "the Apache License, Version 2.0",
    "MPL-2.0": "the Mozilla Public License, version 2.0",
}

_GNU_TITLES_AND_VERSIONS = {
    "GPL-2.0": ("GNU General Public License", "2"),
    "GPL-3.0": ("GNU General Public License", "3"),
    "LGPL-2.1": ("GNU Lesser General Public License", "2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License", "3"),
    "AGPL-3.0": ("GNU Affero General Public License", "3"),
}
_GNU_HEADER = (
    "This program is free software: you can redistribute it and/or modify it under the terms of "
    "the {} as published by the Free Software Foundation, either version {} of the License, or "
    "(at your option) any later version."
)

_CREATIVE_COMMONS_TERMS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

_NOTICES = (
    "Licensed under {}.",
    "Released under {}.",
    "This work is licensed under {}.",
)

# The text after this marker explains how to apply the licence, and many copies omit it.
_END_OF_TERMS = "END OF TERMS AND CONDITIONS"


def common_templates() -> list[tuple[str, str]]:
    """Return the built-in templates as (licence name, text) pairs."""
    templates = list(_STANDARD_WORDING)
    titles = list(_TITLES.items())
    for name, (title, version) in _GNU_TITLES_AND_VERSIONS.items():
        templates.append((name, _GNU_HEADER.format(title, version)))
        titles.append((name, f"the {title}, version {version}"))
    for code, terms in _CREATIVE_COMMONS_TERMS.items():
        titles.append((f"CC-{code}-4.0", f"CC {code} 4.0"))
        titles.append(
            (f"CC-{code}-4.0", f"a Creative Commons {terms} 4.0 International License")
        )
    templates += [
        (name, notice.format(title)) for name, title in titles for notice in _NOTICES
    ]
    templates += [(name, f"SPDX-License-Identifier: {name}") for name in dict(titles)]
    for name, text in full_license_texts().items():
        terms, end_marker, _ = text.partition(_END_OF_TERMS)
        templates += (
            [(name, text), (name, terms + end_marker)] if end_marker else [(name, text)]
        )
    return templates


def full_license_texts() -> dict[str, str]:
    """Load the bundled full licence texts, keyed by licence name."""
    paths = sorted((files("hirewood.llm") / "license_bodies").iterdir(), key=str)
    return {path.name.removesuffix(".txt"): path.read_text("utf-8") for path in paths}
