"""Default templates for license detection."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A license label, the text to match, and the minimum similarity for a match (1 means exact)."""

    label: str
    text: str
    min_similarity: float = 0.7


def exact_template(label: str, text: str) -> LicenseTemplate:
    """Create a template for a short phrase that must match exactly."""
    return LicenseTemplate(label, text, 1.0)


# The names of the three most common families of software licenses.
BASE_PHRASES = (
    exact_template("mit", "MIT License"),
    exact_template("apache", "Apache License"),
    exact_template("gpl", "General Public License"),
)

# Other license names, plus the standard "All rights reserved" notice.
OTHER_PHRASES = (
    exact_template("agpl", "Affero General Public License"),
    exact_template("lgpl", "Lesser General Public License"),
    exact_template("mpl", "Mozilla Public License"),
    exact_template("epl", "Eclipse Public License"),
    exact_template("bsd", "BSD License"),
    exact_template("isc", "ISC License"),
    exact_template("gfdl", "GNU Free Documentation License"),
    exact_template("cc0", "CC0 1.0"),
    exact_template("cc-by", "CC BY 4.0"),
    exact_template("cc-by", "Creative Commons Attribution 4.0"),
    exact_template("cc-by-sa", "CC BY-SA"),
    exact_template("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    exact_template("cc-by-nc", "CC BY-NC"),
    exact_template("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    exact_template("cc-by-nd", "CC BY-ND"),
    exact_template("cc-by-nd", "Creative Commons Attribution-NoDerivatives"),
    exact_template("all-rights-reserved", "All rights reserved"),
)

# Grant clauses from the standard notices that these licenses ask authors to attach to their work.
NOTICES = (
    LicenseTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without '
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
        "Software, and to permit persons to whom the Software is furnished to do so, subject to the following "
        "conditions:",
    ),
    LicenseTemplate(
        "apache",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at",
    ),
    LicenseTemplate(
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
        "option) any later version.",
    ),
    LicenseTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, "
        "this list of conditions and the following disclaimer.",
    ),
    LicenseTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    LicenseTemplate(
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
        "was not distributed with this file, You can obtain one at",
    ),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, "
        "publish, use, compile, sell, or distribute this software, either in source code form or as a compiled "
        "binary, for any purpose, commercial or non-commercial, and by any means.",
    ),
)

TEMPLATES = (*BASE_PHRASES, *OTHER_PHRASES, *NOTICES)
