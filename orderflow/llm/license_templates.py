"""Text templates for license detection."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Template:
    """Reference ``text`` for the license ``label``. A span must score at least ``min_score``; 1 is an exact match."""

    label: str
    text: str
    min_score: float = 1.0


# Short statements that name a license. Changing one word could name a different license, so they must match exactly.
STATEMENTS = (
    Template("agpl-3", "GNU Affero General Public License, version 3"),
    Template("all-rights-reserved", "All rights reserved"),
    Template("apache-2", "Apache License, Version 2"),
    Template("apache-2", "SPDX-License-Identifier: Apache-2.0"),
    Template("bsd-2-clause", "BSD 2-Clause"),
    Template("bsd-3-clause", "BSD 3-Clause"),
    Template("cc-by", "CC BY 4.0"),
    Template("cc-by", "Creative Commons Attribution 4.0"),
    Template("cc-by-nc", "CC BY-NC"),
    Template("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    Template("cc-by-nd", "CC BY-ND"),
    Template("cc-by-sa", "CC BY-SA"),
    Template("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    Template("cc0", "CC0 1.0 Universal"),
    Template("gpl-2", "GNU General Public License, version 2"),
    Template("gpl-3", "GNU General Public License, version 3"),
    Template("lgpl", "GNU Lesser General Public License"),
    Template("mit", "under the MIT License"),
    Template("mit", "SPDX-License-Identifier: MIT"),
    Template("mpl-2", "Mozilla Public License, version 2.0"),
)

# Standard notices that licenses ask authors to include in their work. These often appear with minor rewording.
NOTICES = tuple(
    Template(label, text, min_score=0.7)
    for label, text in {
        "apache-2": """
            Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file
            except in compliance with the License. You may obtain a copy of the License at""",
        "bsd": """
            Redistribution and use in source and binary forms, with or without modification, are
            permitted provided that the following conditions are met: Redistributions of source code
            must retain the above copyright notice, this list of conditions and the following disclaimer.""",
        "gpl-2": """
            This program is free software; you can redistribute it and/or modify it under the terms of
            the GNU General Public License as published by the Free Software Foundation; either
            version 2 of the License, or (at your option) any later version.""",
        "gpl-3": """
            This program is free software: you can redistribute it and/or modify it under the terms of
            the GNU General Public License as published by the Free Software Foundation, either
            version 3 of the License, or (at your option) any later version.""",
        "agpl-3": """
            This program is free software: you can redistribute it and/or modify it under the terms of
            the GNU Affero General Public License as published by the Free Software Foundation, either
            version 3 of the License, or (at your option) any later version.""",
        "lgpl": """
            This library is free software; you can redistribute it and/or modify it under the terms of
            the GNU Lesser General Public License as published by the Free Software Foundation; either
            version 2.1 of the License, or (at your option) any later version.""",
        "isc": """
            Permission to use, copy, modify, and/or distribute this software for any purpose with or
            without fee is hereby granted, provided that the above copyright notice and this permission
            notice appear in all copies.""",
        "mit": """
            Permission is hereby granted, free of charge, to any person obtaining a copy of this software
            and associated documentation files (the "Software"), to deal in the Software without
            restriction, including without limitation the rights to use, copy, modify, merge, publish,
            distribute, sublicense, and/or sell copies of the Software""",
        "mpl-2": """
            This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a
            copy of the MPL was not distributed with this file, You can obtain one at""",
        "unlicense": """
            This is free and unencumbered software released into the public domain. Anyone is free to
            copy, modify, publish, use, compile, sell, or distribute this software""",
    }.items()
)

TEMPLATES = STATEMENTS + NOTICES
