"""Notices of common licences as files carry them."""

from __future__ import annotations

import pytest

from sentivol.llm.licences import TEMPLATES, LicenceMatcher

GNU = ("This {} is free software; you can redistribute it and/or modify it under the terms of the GNU {} Public License as published "
       "by the Free Software Foundation; either version {} of the License, or (at your option) any later version.")
BSD = TEMPLATES["BSD-3-Clause"][1]


@pytest.mark.parametrize("licence, notice", [
    ("GPL-2.0", GNU.format("program", "General", "2")), ("GPL-3.0", GNU.format("program", "General", "3")),
    ("LGPL-2.1", GNU.format("library", "Lesser General", "2.1")), ("AGPL-3.0", GNU.format("program", "Affero General", "3")),
    ("BSD-3-Clause", BSD.replace("the copyright holder nor", "Example Research nor")),
    ("BSD-2-Clause", BSD[:BSD.index("3. Neither")] + "THIS SOFTWARE IS PROVIDED BY THE AUTHOR \"AS IS\" AND ANY EXPRESS OR IMPLIED"),
    ("ISC", "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, "
            "provided that the above copyright notice and this permission notice appear in all copies."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0. If a copy of the MPL was "
                "not distributed with this\n * file, You can obtain one at http://mozilla.org/MPL/2.0/."),
    ("CC-BY-SA-3.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 3.0 Unported License."),
])
def test_notice_has_its_own_licence(licence, notice):
    found = LicenceMatcher(TEMPLATES, 0.8).find(f"Copyright 2020 someone. {notice} More text follows here.")
    assert [name for _, _, name, _ in found] == [licence]
