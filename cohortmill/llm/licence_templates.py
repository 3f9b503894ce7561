"""Templates for licence detection: standard notices and key sentences from the full licence texts."""


def _build_gnu_notices(name: str, abbreviation: str) -> list[str]:
    return [
        f"licensed under the GNU {name} Public License",
        f"you can redistribute it and/or modify it under the terms of the GNU {name} Public License",
        f"You should have received a copy of the GNU {name} Public License along with this program",
        f"released under the {abbreviation}",
        f"SPDX-License-Identifier: {abbreviation}",
    ]


def _build_creative_commons_notices(name: str, abbreviation: str) -> list[str]:
    return [
        f"licensed under a Creative Commons {name} 4.0 International License",
        f"available under the Creative Commons {name} License",
        f"licensed under CC {abbreviation} 4.0",
        f"creativecommons.org/licenses/{abbreviation}/4.0",
    ]


# Sentences that identify the full text of a licence.
FULL_TEXTS = {
    "MIT": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"
    ],
    "BSD": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted"
    ],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee"
    ],
    "MPL": [
        "Mozilla Foundation is the license steward",
        "The contents of this file are subject to the Mozilla Public License",
    ],
    "GPL": [
        "The GNU General Public License is a free, copyleft license for software",
        "This General Public License applies to most of the Free Software Foundation's software",
    ],
    "LGPL": [
        "This license, the Library General Public License, applies to some specially designated software",
        "This license, the Lesser General Public License, applies to some specially designated software",
        "This version of the GNU Lesser General Public License incorporates the terms and conditions",
    ],
    "AGPL": [
        "The GNU Affero General Public License is a free, copyleft license for software"
    ],
    "public-domain": [
        "This is free and unencumbered software released into the public domain",
        "voluntarily elects to apply CC0 to the Work",
    ],
}

# Families that a full licence text references but does not grant. Its copyright line may also reserve all rights.
REFERENCED_FAMILIES = {
    "GPL": ("LGPL", "AGPL"),
    "LGPL": ("GPL",),
    "AGPL": ("GPL",),
    "MPL": ("GPL", "LGPL", "AGPL"),
}

# All numbers are normalised to the same token, so a template matches every version of its family.
_NOTICES = {
    "MIT": [
        "released under the MIT License",
        "or the MIT License, at your option",
        "SPDX-License-Identifier: MIT",
    ],
    "Apache": [
        "licensed under the Apache License, Version 2.0",
        "released under the Apache 2.0 license",
        "apache.org/licenses/LICENSE-2.0",
        "SPDX-License-Identifier: Apache-2.0",
    ],
    "BSD": [
        "released under the BSD License",
        "licensed under the BSD 3-Clause License",
        "SPDX-License-Identifier: BSD-3-Clause",
    ],
    "ISC": [
        "released under the ISC License",
        "SPDX-License-Identifier: ISC",
    ],
    "MPL": [
        "licensed under the Mozilla Public License",
        "This Source Code Form is subject to the terms of the Mozilla Public License",
        "SPDX-License-Identifier: MPL-2.0",
    ],
    "GPL": _build_gnu_notices("General", "GPL"),
    "LGPL": [
        *_build_gnu_notices("Lesser General", "LGPL"),
        *_build_gnu_notices("Library General", "LGPL")[:3],
    ],
    "AGPL": _build_gnu_notices("Affero General", "AGPL"),
    "CC-BY": _build_creative_commons_notices("Attribution", "BY"),
    "CC-BY-SA": _build_creative_commons_notices("Attribution-ShareAlike", "BY-SA"),
    "CC-BY-ND": _build_creative_commons_notices("Attribution-NoDerivatives", "BY-ND"),
    "CC-BY-NC": [
        *_build_creative_commons_notices("Attribution-NonCommercial", "BY-NC"),
        *_build_creative_commons_notices(
            "Attribution-NonCommercial-ShareAlike", "BY-NC-SA"
        ),
        *_build_creative_commons_notices(
            "Attribution-NonCommercial-NoDerivatives", "BY-NC-ND"
        ),
    ],
    "public-domain": [
        "dedicated to the public domain",
        "CC0 1.0 Universal Public Domain Dedication",
    ],
    "proprietary": [
        "All rights reserved",
        "No part of this publication may be reproduced without prior written permission",
        "Unauthorized copying of this file is strictly prohibited",
    ],
}

TEMPLATES = {
    family: [*notices, *FULL_TEXTS.get(family, ())]
    for family, notices in _NOTICES.items()
}

# Sentences that share vocabulary with the templates but declare no known licence.
HARD_NEGATIVES = [
    "licensed under the terms of a separate agreement",
    "released under a custom license",
    "licensed under the Example Community License, Version 1.0",
    "SPDX-License-Identifier: LicenseRef-Custom",
    "you need a license to drive in public",
    "the museum is open to the general public free of charge",
    "she studied at MIT and was released from her contract",
    "the Apache web server, version 2.4, runs on BSD and GNU systems",
    "all seats are reserved, and all people have rights",
    "a creative use of the commons needs attribution",
    "the domain is open to the public",
    "permission was granted to copy this page",
]
