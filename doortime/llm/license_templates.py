"""Default notice templates for license scanning."""

from typing import NamedTuple

# Ordered from least to most restrictive.
CATEGORIES = (
    "public_domain",
    "permissive",
    "copyleft",
    "non_commercial",
    "proprietary",
)


class LicenseTemplate(NamedTuple):
    license: str
    category: str
    text: str


def _build_templates(
    license_id: str, category: str, names: list[str], *excerpts: str
) -> list[LicenseTemplate]:
    return [
        LicenseTemplate(license_id, category, text)
        for text in [*(f"under {name}" for name in names), *excerpts]
    ]


def _gnu_templates(
    license_id: str, variant: str, version: str
) -> list[LicenseTemplate]:
    name = f"the GNU {variant} Public License"
    version_clause = f"as published by the Free Software Foundation, either version {version} of the License"
    header = f"the terms of {name} {version_clause}"
    return _build_templates(
        license_id, "copyleft", [f"{name}, version {version}", header]
    )


def _creative_commons_templates(
    code: str, category: str, title: str
) -> list[LicenseTemplate]:
    names = [f"CC {code} 4.0", f"a Creative Commons {title} 4.0 International License"]
    return _build_templates(f"CC-{code}-4.0", category, names)


# Each license's SPDX identifier, the names used for it in notices, and a distinctive excerpt from its public text.
TEMPLATES = (
    *_build_templates("CC0-1.0", "public_domain", ["CC0 1.0 Universal"]),
    *_build_templates(
        "Unlicense",
        "public_domain",
        [],
        "This is free and unencumbered software released into the public domain.",
    ),
    *_build_templates(
        "MIT",
        "permissive",
        ["the MIT License"],
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction',
    ),
    *_build_templates(
        "Apache-2.0",
        "permissive",
        ["the Apache License, Version 2.0"],
        "Unless required by applicable law or agreed to in writing, software distributed under the License is "
        'distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.',
    ),
    *_build_templates(
        "BSD-2-Clause",
        "permissive",
        ["the BSD 2-Clause License"],
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met",
    ),
    *_build_templates(
        "BSD-3-Clause",
        "permissive",
        ["the BSD 3-Clause License"],
        "nor the names of its contributors may be used to endorse or promote products derived from this software "
        "without specific prior written permission.",
    ),
    *_build_templates(
        "ISC",
        "permissive",
        ["the ISC License"],
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
    ),
    *_creative_commons_templates("BY", "permissive", "Attribution"),
    *_build_templates(
        "MPL-2.0",
        "copyleft",
        ["the Mozilla Public License, version 2.0"],
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    *_gnu_templates("GPL-2.0", "General", "2"),
    *_gnu_templates("GPL-3.0", "General", "3"),
    *_gnu_templates("LGPL-2.1", "Lesser General", "2.1"),
    *_gnu_templates("LGPL-3.0", "Lesser General", "3"),
    *_gnu_templates("AGPL-3.0", "Affero General", "3"),
    *_creative_commons_templates("BY-SA", "copyleft", "Attribution-ShareAlike"),
    *_creative_commons_templates(
        "BY-NC", "non_commercial", "Attribution-NonCommercial"
    ),
    *_creative_commons_templates(
        "BY-NC-SA", "non_commercial", "Attribution-NonCommercial-ShareAlike"
    ),
    *_creative_commons_templates(
        "BY-NC-ND", "non_commercial", "Attribution-NonCommercial-NoDerivatives"
    ),
    *_build_templates(
        "LicenseRef-all-rights-reserved", "proprietary", [], "All rights reserved."
    ),
)
