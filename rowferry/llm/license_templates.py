"""Templates for the grants and standard notices of common public licenses."""

from __future__ import annotations

from rowferry.llm.token_automata import Template


def _optional(text: str) -> str:
    return f"<<beginOptional>>{text}<<endOptional>>"


def _variable(name: str, max_words: int) -> str:
    return f"<<var;name={name};words={max_words}>>"


_MIT = f"""
    Permission is hereby granted, free of charge, to any person obtaining a copy of
    {_variable("work", 12)} to deal in the {_variable("work", 1)} without restriction, including without
    limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
    copies of the {_variable("work", 1)}, and to permit persons to whom the {_variable("work", 2)} furnished
    to do so, subject to the following conditions: The above copyright notice and this permission
    notice {_optional("(including the next paragraph)")} shall be included in all copies or
    substantial portions of the {_optional("Software.")}
"""

_ISC = f"""
    Permission to use, copy, modify, and{_optional("/or")} distribute this software for any purpose
    with or without fee is hereby granted, provided that the above copyright notice and this
    permission notice appear in all copies.
"""

_BSD_CONDITIONS = f"""
    Redistribution and use in source and binary forms, with or without modification, are permitted
    provided that the following conditions are met:
    {_variable("bullet", 1)} Redistributions of source code must retain the above copyright notice, this
    list of conditions and the following disclaimer.
    {_variable("bullet", 1)} Redistributions in binary form must reproduce the above copyright notice,
    this list of conditions and the following disclaimer in the documentation and/or other
    materials provided with the distribution.
"""

_BSD_NO_ENDORSEMENT = f"""
    {_variable("bullet", 1)} Neither the {_variable("holder", 20)} may be used to endorse or promote products
    derived from this software without specific prior written permission.
"""

_BSD_DISCLAIMER = f'THIS SOFTWARE IS PROVIDED {_variable("holder", 15)} "AS IS"'

_APACHE = f"""
    Licensed under the Apache License, Version 2.0 {_optional('(the "License");')}
    {_optional(f"you may not use this {_variable('work', 2)} except in compliance with the License.")}
"""

_MOZILLA = f"""
    subject to the terms of the Mozilla Public License, {_optional("v.")} {_optional("version")} 2.0
"""

_UNLICENSE = "This is free and unencumbered software released into the public domain."

# Maps each GNU license label to its title and version.
_GNU = {
    "gpl-2": ("General Public License", "2"),
    "gpl-3": ("General Public License", "3"),
    "lgpl-2.1": ("Lesser General Public License", "2.1"),
    "lgpl-3": ("Lesser General Public License", "3"),
    "agpl-3": ("Affero General Public License", "3"),
}
_GNU_PUBLISHER = _optional("as published by the Free Software Foundation,") + _optional(
    "either"
)

# Maps each Creative Commons license label to its full name.
_CREATIVE_COMMONS = {
    "cc-by": "Attribution",
    "cc-by-sa": "Attribution-ShareAlike",
    "cc-by-nd": "Attribution-NoDerivatives",
    "cc-by-nc": "Attribution-NonCommercial",
    "cc-by-nc-sa": "Attribution-NonCommercial-ShareAlike",
    "cc-by-nc-nd": "Attribution-NonCommercial-NoDerivatives",
}

STANDARD_TEMPLATES = (
    Template("mit-grant", "mit", _MIT),
    Template("mit-notice", "mit", f"under the {_optional('terms of the')} MIT License"),
    Template("isc-grant", "isc", _ISC),
    Template("bsd-2-grant", "bsd-2", _BSD_CONDITIONS + _BSD_DISCLAIMER),
    Template(
        "bsd-3-grant", "bsd-3", _BSD_CONDITIONS + _BSD_NO_ENDORSEMENT + _BSD_DISCLAIMER
    ),
    Template("apache-2-notice", "apache-2", _APACHE),
    Template("mpl-2-notice", "mpl-2", _MOZILLA),
    Template("unlicense-grant", "unlicense", _UNLICENSE),
    Template("cc0-notice", "cc0", f"CC0 1.0 {_optional('Universal')}"),
    Template("reservation", "all-rights-reserved", "All rights reserved."),
    *(
        Template(
            f"{label}-notice",
            label,
            f"the GNU {title} {_GNU_PUBLISHER} version {version}",
        )
        for label, (title, version) in _GNU.items()
    ),
    *(
        Template(f"{label}-{version}-{form}", label, f"{text} {version}")
        for label, full_name in _CREATIVE_COMMONS.items()
        for form, text in (("short", label), ("long", f"Creative Commons {full_name}"))
        for version in ("3.0", "4.0")
    ),
)
