"""Default notice templates for license scanning."""

from __future__ import annotations

from typing import NamedTuple

# Ordered from least to most restrictive.
LICENSE_CATEGORIES = (
    "public_domain",
    "permissive",
    "copyleft",
    "no_derivatives",
    "non_commercial",
    "reserved",
)


class LicenseTemplate(NamedTuple):
    """A notice that grants a license or reserves rights. A license may have multiple templates."""

    license: str
    terms: str
    text: str


# Maps each SPDX identifier to its category and the names that follow "under" in a one-line notice.
_NAMED_LICENSES = {
    "MIT": ("permissive", "the MIT License"),
    "ISC": ("permissive", "the ISC License"),
    "Apache-2.0": (
        "permissive",
        "the Apache License, Version 2.0",
        "the Apache License 2.0",
        "the Apache 2.0 License",
    ),
    "BSD-2-Clause": (
        "permissive",
        "the BSD 2-Clause License",
        "the 2-Clause BSD License",
    ),
    "BSD-3-Clause": (
        "permissive",
        "the BSD 3-Clause License",
        "the 3-Clause BSD License",
    ),
    "MPL-2.0": (
        "copyleft",
        "the Mozilla Public License, Version 2.0",
        "the Mozilla Public License 2.0",
    ),
    "GPL-2.0": (
        "copyleft",
        "the GNU General Public License, version 2",
        "the GNU GPL v2",
        "the GPLv2",
    ),
    "GPL-3.0": (
        "copyleft",
        "the GNU General Public License, version 3",
        "the GNU GPL v3",
        "the GPLv3",
    ),
    "LGPL-2.1": ("copyleft", "the GNU Lesser General Public License, version 2.1"),
    "LGPL-3.0": ("copyleft", "the GNU Lesser General Public License, version 3"),
    "AGPL-3.0": ("copyleft", "the GNU Affero General Public License, version 3"),
    "CC0-1.0": ("public_domain", "CC0 1.0"),
    "CC-BY-4.0": ("permissive", "CC BY 4.0", "a Creative Commons Attribution 4.0"),
    "CC-BY-SA-4.0": (
        "copyleft",
        "CC BY-SA 4.0",
        "a Creative Commons Attribution-ShareAlike 4.0",
    ),
    "CC-BY-ND-4.0": (
        "no_derivatives",
        "CC BY-ND 4.0",
        "a Creative Commons Attribution-NoDerivatives 4.0",
    ),
    "CC-BY-NC-4.0": (
        "non_commercial",
        "CC BY-NC 4.0",
        "a Creative Commons Attribution-NonCommercial 4.0",
    ),
    "CC-BY-NC-SA-4.0": ("non_commercial", "CC BY-NC-SA 4.0"),
    "CC-BY-NC-ND-4.0": ("non_commercial", "CC BY-NC-ND 4.0"),
    "Unlicense": ("public_domain", "the Unlicense"),
}

_SHORT_NOTICE_FORMATS = ("under {}", "under the terms of {}")

# Grant clauses from the published license texts and standard file headers.
_GNU_HEADER = """is free software: you can redistribute it and/or modify it under the terms of the GNU {} Public
    License as published by the Free Software Foundation, either version {} of the License, or (at your option) any
    later version."""

_BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without modification, are permitted
    provided that the following conditions are met: 1. Redistributions of source code must retain the above copyright
    notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the
    above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other
    materials provided with the distribution."""

_LICENSE_PARAGRAPHS = {
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including
        without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies
        of the Software, and to permit persons to whom the Software is furnished to do so""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except
        in compliance with the License. You may obtain a copy of the License at""",
    "BSD-2-Clause": _BSD_CONDITIONS,
    "BSD-3-Clause": f"""{_BSD_CONDITIONS} 3. Neither the name of the copyright holder nor the names of its contributors
        may be used to endorse or promote products derived from this software without specific prior written
        permission.""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
        MPL was not distributed with this file, You can obtain one at""",
    "GPL-2.0": _GNU_HEADER.format("General", "2"),
    "GPL-3.0": _GNU_HEADER.format("General", "3"),
    "LGPL-2.1": _GNU_HEADER.format("Lesser General", "2.1"),
    "LGPL-3.0": _GNU_HEADER.format("Lesser General", "3"),
    "AGPL-3.0": _GNU_HEADER.format("Affero General", "3"),
    "Unlicense": "This is free and unencumbered software released into the public domain.",
}

COMMON_TEMPLATES = (
    *(
        LicenseTemplate(license_id, category, notice_format.format(name))
        for license_id, (category, *names) in _NAMED_LICENSES.items()
        for name in names
        for notice_format in _SHORT_NOTICE_FORMATS
    ),
    *(
        LicenseTemplate(license_id, entry[0], f"SPDX-License-Identifier: {license_id}")
        for license_id, entry in _NAMED_LICENSES.items()
    ),
    *(
        LicenseTemplate(license_id, _NAMED_LICENSES[license_id][0], text)
        for license_id, text in _LICENSE_PARAGRAPHS.items()
    ),
    LicenseTemplate("All-Rights-Reserved", "reserved", "All rights reserved"),
)
