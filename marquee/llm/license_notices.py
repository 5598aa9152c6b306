"""Short license notices and file headers by SPDX name; longer texts are in the folder `templates`.

Words in braces tell a license from its versions and variants: a text has to
have them, side by side, to be given the name.
"""

from __future__ import annotations

from itertools import product

_PLAIN = (
    ("MIT", "Released under the {MIT} License"),
    ("ISC", "Released under the {ISC} License"),
    ("Apache-2.0", "Licensed under the {Apache} License, Version {2}.0"),
    ("MPL-2.0", "subject to the terms of the {Mozilla} Public License, v. {2}.0"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the {Mozilla} Public License, v. {2}.0. If a copy "
                "of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."),
    ("MPL-1.1", "subject to the {Mozilla} Public License Version {1.1}"),
    ("BSD-3-Clause", "Released under the {BSD} License"),
    ("BSD-3-Clause", "Released under the {BSD 3-Clause} License"),
    ("BSD-3-Clause", "Released under the {3-Clause BSD} License"),
    ("BSD-2-Clause", "Released under the {BSD 2-Clause} License"),
    ("BSD-2-Clause", "Released under the {2-Clause BSD} License"),
    ("CC0-1.0", "Licensed under {CC0} 1.0"),
    ("LicenseRef-All-Rights-Reserved", "All rights reserved"),
)

_GNU = (("GPL-1.0", "General", "1"), ("GPL-2.0", "General", "2"), ("GPL-3.0", "General", "3"),
        ("LGPL-2.0", "Library General", "2"), ("LGPL-2.0", "Lesser General", "2"),
        ("LGPL-2.1", "Lesser General", "2.1"), ("LGPL-3.0", "Lesser General", "3"),
        ("AGPL-3.0", "Affero General", "3"))
_GNU_TERMS = (
    "the {{GNU {kind} Public License}} as published by the Free Software Foundation, either {{version {version} of}} "
    "the License, or (at your option) any later version.",
    "the {{GNU {kind} Public License}} {{version {version}}} as published by the Free Software Foundation.",
    "{{version {version} of}} the {{GNU {kind} Public License}} as published by the Free Software Foundation.",
)
_GNU_HEADER = ("This program is free software: you can redistribute it and/or modify it under the terms of {terms} "
               "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even "
               "the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {kind} Public "
               "License for more details.")

_CREATIVE_COMMONS = (("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-NC", "Attribution-NonCommercial"),
                     ("BY-ND", "Attribution-NoDerivatives"), ("BY-ND", "Attribution-NoDerivs"),
                     ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
                     ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
                     ("BY-NC-ND", "Attribution-NonCommercial-NoDerivs"))
# The passage of a whole license text that names it: from version 4.0 on, and before.
_CC_ACCEPTANCE = ("By exercising the Licensed Rights (defined below), You accept and agree to be bound by the terms and "
                  "conditions of this Creative Commons {{{title} {version}}} International Public License")
_CC_TITLE = ("{{{title} {version}}} Unported CREATIVE COMMONS CORPORATION IS NOT A LAW FIRM AND DOES NOT PROVIDE LEGAL "
             "SERVICES. DISTRIBUTION OF THIS LICENSE DOES NOT CREATE AN ATTORNEY-CLIENT RELATIONSHIP.")


def _gnu() -> list[tuple[str, str]]:
    out = []
    for name, kind, version in _GNU:
        out.append((name, f"licensed under the {{GNU {kind} Public License}}, version {{{version}}}"))
        out += [(name, _GNU_HEADER.format(terms=terms.format(kind=kind, version=version), kind=kind))
                for terms in _GNU_TERMS]
    return out


def _creative_commons() -> list[tuple[str, str]]:
    out = []
    for (short, title), version in product(_CREATIVE_COMMONS, ("1.0", "2.0", "2.5", "3.0", "4.0")):
        name = f"CC-{short}-{version}"
        passage = _CC_ACCEPTANCE if version == "4.0" else _CC_TITLE
        # "CC BY 4" is version 4.0.
        number = f"{version[0]}}}.0" if version.endswith(".0") else f"{version}}}"
        out += [(name, f"Licensed under {{CC {short} {number}"),
                (name, f"licensed under a {{Creative Commons {title} {number} International License"),
                (name, passage.format(title=title, version=version))]
    return out


NOTICES = tuple(dict.fromkeys([*_PLAIN, *_gnu(), *_creative_commons()]))
