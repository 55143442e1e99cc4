"""Notice templates used to detect common licenses."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Template:
    """A license notice template, where `license` is the SPDX identifier.

    Templates in the same `family` share most of their text, so only the best match among them
    determines a document's license.
    """

    name: str
    license: str
    text: str
    family: str | None = None


_GNU_HEADER = """This {work} is free software: you can redistribute it and/or modify it under the
    terms of the GNU {license} as published by the Free Software Foundation, either version
    {version} of the License, or (at your option) any later version."""

_BSD_TWO_CLAUSES = """Redistribution and use in source and binary forms, with or without
    modification, are permitted provided that the following conditions are met: 1. Redistributions
    of source code must retain the above copyright notice, this list of conditions and the following
    disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this
    list of conditions and the following disclaimer in the documentation and/or other materials
    provided with the distribution."""

_BSD_THIRD_CLAUSE = """ 3. Neither the name of the copyright holder nor the names of its
    contributors may be used to endorse or promote products derived from this software without
    specific prior written permission."""

# Standard headers and grants, as published by the license stewards.
_HEADERS = (
    Template(
        "Apache-2.0 header",
        "Apache-2.0",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file
        except in compliance with the License. You may obtain a copy of the License at""",
    ),
    Template("BSD-2-Clause grant", "BSD-2-Clause", _BSD_TWO_CLAUSES, "BSD"),
    Template(
        "BSD-3-Clause grant",
        "BSD-3-Clause",
        _BSD_TWO_CLAUSES + _BSD_THIRD_CLAUSE,
        "BSD",
    ),
    *(
        Template(
            f"{spdx} header",
            spdx,
            _GNU_HEADER.format(work=work, license=name, version=v),
            "GNU",
        )
        for spdx, work, name, v in (
            ("AGPL-3.0", "program", "Affero General Public License", "3"),
            ("GPL-2.0", "program", "General Public License", "2"),
            ("GPL-3.0", "program", "General Public License", "3"),
            ("LGPL-2.1", "library", "Lesser General Public License", "2.1"),
        )
    ),
    Template(
        "ISC grant",
        "ISC",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or
        without fee is hereby granted, provided that the above copyright notice and this permission
        notice appear in all copies.""",
    ),
    Template(
        "MIT grant",
        "MIT",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software""",
    ),
    Template(
        "MPL-2.0 header",
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    Template(
        "Unlicense grant",
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
)

# One-line license statements found in footers and README files.
_STATEMENTS = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("CC-BY-4.0", "CC BY 4.0"),
    ("CC-BY-4.0", "Creative Commons Attribution 4.0"),
    ("CC-BY-NC-4.0", "CC BY-NC 4.0"),
    ("CC-BY-NC-4.0", "Creative Commons Attribution-NonCommercial 4.0"),
    ("CC-BY-NC-SA-4.0", "CC BY-NC-SA 4.0"),
    ("CC-BY-ND-4.0", "CC BY-ND 4.0"),
    ("CC-BY-SA-4.0", "CC BY-SA 4.0"),
    ("CC-BY-SA-4.0", "Creative Commons Attribution-ShareAlike 4.0"),
    ("CC0-1.0", "CC0 1.0 Universal"),
    ("GPL-2.0", "GNU General Public License, version 2"),
    ("GPL-3.0", "GNU General Public License, version 3"),
    ("LicenseRef-All-Rights-Reserved", "All rights reserved"),
    ("MIT", "under the MIT License"),
)

_SPDX_TAG_IDS = (
    "AGPL-3.0",
    "Apache-2.0",
    "BSD-2-Clause",
    "BSD-3-Clause",
    "GPL-2.0",
    "GPL-3.0",
    "ISC",
    "LGPL-2.1",
    "MIT",
    "MPL-2.0",
    "Unlicense",
)

TEMPLATES = (
    *_HEADERS,
    *(Template(text, spdx, text) for spdx, text in _STATEMENTS),
    *(
        Template(f"{spdx} tag", spdx, f"SPDX-License-Identifier: {spdx}")
        for spdx in _SPDX_TAG_IDS
    ),
)
