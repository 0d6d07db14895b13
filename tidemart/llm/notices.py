"""Usual wordings of licence notices, by SPDX identifier."""

from __future__ import annotations

import re
from importlib.resources import files

# Names as notices write them.  Names without a version are left out where versions differ.
NAMES = {
    "MIT": ["MIT License", "MIT Licence", "MIT open source license", "MIT/X11 License", "Expat License"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache License v2.0", "Apache 2.0 License",
                   "Apache Software License 2.0", "Apache-2.0 License", "Apache 2.0", "Apache License v2"],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License", "FreeBSD License",
                     "two-clause BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License", "New BSD License", "Modified BSD License",
                     "three-clause BSD License", "Revised BSD License"],
    "ISC": ["ISC License", "ISC Licence"],
    "MPL-2.0": ["Mozilla Public License, Version 2.0", "Mozilla Public License 2.0", "Mozilla Public License, v. 2.0",
                "MPL 2.0"],
    "EPL-2.0": ["Eclipse Public License 2.0", "Eclipse Public License v2.0", "Eclipse Public License, Version 2.0",
                "Eclipse Public License v. 2.0", "EPL 2.0"],
    "BSL-1.0": ["Boost Software License", "Boost Software License, Version 1.0"],
    "Zlib": ["zlib License", "zlib/libpng License"],
    "Unlicense": ["Unlicense"],
    "CC0-1.0": ["CC0 1.0", "Creative Commons Zero", "Creative Commons CC0", "CC0 1.0 Universal"],
}
for _code, _long in {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial",
                     "BY-ND": "Attribution-NoDerivatives", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
                     "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}.items():
    for _version in ("3.0", "4.0"):
        NAMES[f"CC-{_code}-{_version}"] = [f"CC {_code} {_version}", f"Creative Commons {_long} {_version}",
                                           f"Creative Commons {_code} {_version}"]
GNU = [("GPL", "General Public License", "1"), ("GPL", "General Public License", "2"),
       ("GPL", "General Public License", "3"), ("LGPL", "Library General Public License", "2"),
       ("LGPL", "Lesser General Public License", "2.1"), ("LGPL", "Lesser General Public License", "3"),
       ("AGPL", "Affero General Public License", "3")]
for _short, _long, _version in GNU:
    NAMES[f"{_short}-{_version if '.' in _version else _version + '.0'}"] = [
        name for long in (f"GNU {_long}", f"GNU {_short}", _short, f"GNU {_long} ({_short})")
        for name in (f"{long}, version {_version}", f"{long} v{_version}", f"{long} {_version}")] + [
        f"{_short}v{_version}", f"GNU {_short}v{_version}",
        f"version {_version} of the GNU {_long}", f"version {_version} of the GNU {_short}"]

LEADS = ["under", "terms of", "conditions of"]
# Before names so short that "under the" and the name are no five words.
VERBS = [f"{verb} under" for verb in (
    "licensed", "licenced", "released", "distributed", "available", "provided", "published", "is", "are", "shared",
    "offered", "used", "made available", "open sourced", "redistributed", "covered")] + [
    "covered by", "governed by", "subject to", "terms of", "conditions of", "according to", "in accordance with"]

HEADERS = [
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License"),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("Apache-2.0", "http://www.apache.org/licenses/LICENSE-2.0"),
    ("CC0-1.0", "creativecommons.org/publicdomain/zero/1.0"),
    # A notice that names no version allows any.
    ("GPL-1.0-or-later", "under the terms of the GNU General Public License as published by the Free Software Foundation"),
]
GNU_HEADER = ("{it} is free software; you can redistribute it and/or modify it under the terms of the GNU {name} as published "
              "by the Free Software Foundation; either version {version} of the License, or (at your option) any later version.")
GNU_GRANT = ("under the terms of the GNU {name} as published by the Free Software Foundation; {either}version {version} "
             "of the License")


def _words(text: str) -> int:
    return len(re.findall(r"[^\W_]+", text))


def usual_notices() -> list[tuple[str, str]]:
    """``(licence, notice)``: full texts, standard headers and one-sentence notices, of five words or more."""
    found = [(f.name.removesuffix(".txt"), f.read_text("utf-8")) for f in files(__package__).joinpath("licence_texts").iterdir()
             if f.name.endswith(".txt")]
    found += HEADERS
    for short, name, version in GNU:
        licence = f"{short}-{version if '.' in version else version + '.0'}"
        found += [(licence, GNU_HEADER.format(it=it, name=name, version=version)) for it in ("This program", "This library")]
        found += [(licence, GNU_GRANT.format(either=either, name=name, version=version)) for either in ("", "either ")]
    for licence, names in NAMES.items():
        found.append((licence, f"SPDX-License-Identifier: {licence}"))
        if licence.startswith("CC-"):
            found.append((licence, f"creativecommons.org/licenses/{licence[3:-4].lower()}/{licence[-3:]}"))
        for name in names:
            for article in ("the ", "a ", "") if licence.startswith(("CC", "BSD")) else ("the ", ""):
                leads = LEADS if _words(f"under {article}{name}") >= 5 else VERBS
                found += [(licence, f"{lead} {article}{name}") for lead in leads]
    return sorted({(licence, notice) for licence, notice in found if _words(notice) >= 5})
