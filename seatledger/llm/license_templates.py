"""Default templates for the licence scanner: full texts, file headers, notices and SPDX tags."""

from __future__ import annotations

from importlib.resources import files
from importlib.resources.abc import Traversable
from typing import NamedTuple

# GNU licences by SPDX identifier: (name, version, term for the work in the standard header).
GNU_LICENSES = {
    "GPL-2.0": ("GNU General Public License", "2", "program"),
    "GPL-3.0": ("GNU General Public License", "3", "program"),
    "LGPL-2.0": ("GNU Library General Public License", "2", "library"),
    "LGPL-2.1": ("GNU Lesser General Public License", "2.1", "library"),
    "LGPL-3.0": ("GNU Lesser General Public License", "3", "program"),
    "AGPL-3.0": ("GNU Affero General Public License", "3", "program"),
}
GNU_HEADER = """This {work} is free software: you can redistribute it and/or modify it under the terms of the {name} as
published by the Free Software Foundation, either version {version} of the License, or (at your option) any later
version."""

# Creative Commons licence terms and their valid combinations.
CC_TERMS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "SA": "ShareAlike",
    "ND": "NoDerivatives",
}
CC_LICENSES = ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND")

# Licence names as they appear in notices, keyed by SPDX identifier.
LICENSE_NAMES = {
    "MIT": ("the MIT License",),
    "ISC": ("the ISC License",),
    "BSD-2-Clause": ("the BSD 2-Clause License",),
    "BSD-3-Clause": ("the BSD 3-Clause License",),
    "Apache-2.0": (
        "the Apache License, Version 2.0",
        "the Apache 2.0 License",
        "the Apache License 2.0",
    ),
    "MPL-2.0": ("the Mozilla Public License, Version 2.0",),
    **{
        spdx: (f"the {name}, Version {version}",)
        for spdx, (name, version, _) in GNU_LICENSES.items()
    },
    "CC0-1.0": ("CC0 1.0",),
    **{
        f"CC-{terms}-4.0": (
            f"CC {terms} 4.0",
            f"a Creative Commons {'-'.join(map(CC_TERMS.get, terms.split('-')))} 4.0 International License",
        )
        for terms in CC_LICENSES
    },
}


class LicenseTemplate(NamedTuple):
    license: str
    text: str


def read_templates(directory: Traversable) -> list[LicenseTemplate]:
    """Read a template from each ``<licence>.txt`` or ``<licence>.header.txt`` in a directory, such as the SPDX list."""
    texts = (
        (file.name, file.read_text(encoding="utf-8"))
        for file in directory.iterdir()
        if file.name.endswith(".txt")
    )
    return sorted(
        LicenseTemplate(name.removesuffix(".txt").removesuffix(".header"), text)
        for name, text in texts
    )


def load_default_templates() -> list[LicenseTemplate]:
    return [
        *read_templates(files(__package__) / "license_texts"),
        *(
            LicenseTemplate(
                spdx, GNU_HEADER.format(name=name, version=version, work=work)
            )
            for spdx, (name, version, work) in GNU_LICENSES.items()
        ),
        *(
            LicenseTemplate(spdx, f"Licensed under {name}.")
            for spdx, names in LICENSE_NAMES.items()
            for name in names
        ),
        *(
            LicenseTemplate(spdx, f"SPDX-License-Identifier: {spdx}")
            for spdx in LICENSE_NAMES
        ),
        LicenseTemplate("LicenseRef-AllRightsReserved", "All rights reserved."),
    ]
