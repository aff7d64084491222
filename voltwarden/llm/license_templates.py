"""Text templates for common public licences: names, SPDX tags and standard notices."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

# Licence categories in ascending precedence. A text gets the highest one it matches, so any grant overrides "reserved".
TERMS = (
    "reserved",
    "public_domain",
    "permissive",
    "copyleft",
    "no_derivatives",
    "noncommercial",
)


class Template(NamedTuple):
    """One text variant of a licence, with its SPDX identifier and category."""

    license: str
    terms: str
    text: str


MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software,
and to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above
copyright notice and this permission notice shall be included in all copies or substantial portions of the Software."""

ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""

BSD_GRANT = """Redistribution and use in source and binary forms, with or without modification, are permitted provided
that the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this
list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright
notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution."""

BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""

APACHE_NOTICE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at"""

MOZILLA_NOTICE = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at"""

GNU_NOTICE = """is free software: you can redistribute it and/or modify it under the terms of the {name} as published by
the Free Software Foundation, either version {version} of the License, or (at your option) any later version."""

UNLICENSE_NOTICE = (
    "This is free and unencumbered software released into the public domain."
)

# Maps each SPDX identifier to its licence category, followed by its text variants.
LICENSE_TEXTS = {
    "Apache-2.0": (
        "permissive",
        "Apache License, Version 2.0",
        "Apache License 2.0",
        APACHE_NOTICE,
    ),
    "BSD-2-Clause": ("permissive", "BSD 2-Clause", "2-Clause BSD", BSD_GRANT),
    "BSD-3-Clause": (
        "permissive",
        "BSD 3-Clause",
        "3-Clause BSD",
        f"{BSD_GRANT} {BSD_THIRD_CLAUSE}",
    ),
    "CC0-1.0": ("public_domain", "CC0 1.0", "Creative Commons Zero"),
    "ISC": ("permissive", "the ISC License", ISC_GRANT),
    "MIT": ("permissive", "the MIT License", "under MIT License", MIT_GRANT),
    "MPL-2.0": (
        "copyleft",
        "Mozilla Public License, version 2.0",
        "Mozilla Public License 2.0",
        MOZILLA_NOTICE,
    ),
    "Unlicense": ("public_domain", UNLICENSE_NOTICE),
}

GNU_FAMILIES = {
    "AGPL": ("GNU Affero General Public License", "3"),
    "GPL": ("GNU General Public License", "2", "3"),
    "LGPL": ("GNU Lesser General Public License", "2.1", "3"),
}

CREATIVE_COMMONS = {
    "BY": ("permissive", "Attribution"),
    "BY-NC": ("noncommercial", "Attribution-NonCommercial"),
    "BY-NC-ND": ("noncommercial", "Attribution-NonCommercial-NoDerivatives"),
    "BY-NC-SA": ("noncommercial", "Attribution-NonCommercial-ShareAlike"),
    "BY-ND": ("no_derivatives", "Attribution-NoDerivatives"),
    "BY-SA": ("copyleft", "Attribution-ShareAlike"),
}


def _iter_license_texts() -> Iterator[tuple[str, tuple[str, ...]]]:
    yield from LICENSE_TEXTS.items()
    for family, (name, *versions) in GNU_FAMILIES.items():
        for version in versions:
            aliases = (
                f"{name}, version {version}",
                f"{name} v{version}",
                f"GNU {family} v{version}",
            )
            yield f"{family}-{float(version)}", (
                "copyleft",
                *aliases,
                GNU_NOTICE.format(name=name, version=version),
            )
    for code, (terms, name) in CREATIVE_COMMONS.items():
        for version in ("3.0", "4.0"):
            yield f"CC-{code}-{version}", (
                terms,
                f"CC {code} {version}",
                f"Creative Commons {name} {version}",
            )


def standard_templates() -> list[Template]:
    """Return the default templates for licence scanning."""
    templates = [
        Template(spdx_id, terms, text)
        for spdx_id, (terms, *texts) in _iter_license_texts()
        for text in (f"SPDX-License-Identifier: {spdx_id}", *texts)
    ]
    return [
        *templates,
        Template("LicenseRef-All-Rights-Reserved", "reserved", "All rights reserved"),
    ]
